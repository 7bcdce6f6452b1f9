"""Text cleansing expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the JVM's String.trim removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def strip_control(c: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def capitalize_first(c: Column) -> Column:
    """Upper-case only the first character; the rest is left as it is."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def sentence_case(c: Column) -> Column:
    """Strip edge control characters, lower-case, capitalise the first character."""
    return capitalize_first(F.lower(strip_control(c)))


def email_parts(email: Column) -> dict[str, Column]:
    """Split an email after dropping trailing '@'; valid means exactly two parts.

    '@b' and 'a@b@' are valid, 'a@', 'ab' and 'a@b@c' are not.
    """
    stripped = F.regexp_replace(email, r"@+\z", "")
    parts = F.split(stripped, "@", -1)
    # The JVM drops trailing empty tokens, so text that is empty after the
    # strip splits into nothing rather than one empty token.
    n = F.when(stripped == "", F.lit(0)).otherwise(F.size(parts))
    valid = n == 2
    user = F.when(valid, F.get(parts, 0))
    domain = F.when(valid, F.get(parts, 1))
    return {
        "user": user,
        "domain": domain,
        "valid": F.when(email.isNull(), F.lit(None).cast("boolean")).otherwise(valid),
        "rebuilt": F.when(valid, F.concat(user, F.lit("@"), domain)),
    }


def email_is_broken(email: Column) -> Column:
    """True where a non-null email does not split into exactly user and domain."""
    return email.isNotNull() & ~email_parts(email)["valid"]


def normalized_email(email: Column) -> Column:
    """Matching key for emails: edge white space trimmed, Unicode lower case."""
    return F.lower(strip_whitespace(email))


def phone_digits(phone: Column) -> Column:
    """Phone reduced to its ASCII digits; null when none are left."""
    d = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(d != "", d)


def space_tokens(text: Column) -> Column:
    """Split on every single space as the JVM does: trailing empty tokens are
    dropped, '' gives one empty token and text of spaces only gives none."""
    trimmed = F.regexp_replace(text, r" +\z", "")
    return F.when(text == "", F.array(F.lit(""))).when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of a text template from columns (mail merge).

    Null values render as '' rather than 'null'; literal percent signs and names
    without a value stay as written.
    """
    field = "{(" + "|".join(map(re.escape, values)) + ")}"
    names = re.findall(field, template)
    fmt = re.sub(field, "%s", template.replace("%", "%%"))
    return F.format_string(fmt, *[F.coalesce(values[n].cast("string"), F.lit("")) for n in names])
