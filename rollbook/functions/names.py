"""Normalization, validation and parsing of role, schema and object names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook import settings
from rollbook.functions.logic import ColumnOrName, as_column


def normalize_identifier(name: ColumnOrName) -> Column:
    """Lowercase an unquoted identifier, or unquote a double-quoted one and preserve its case."""
    name = as_column(name)
    is_quoted = (F.length(name) >= 2) & name.startswith('"') & name.endswith('"')
    return F.when(is_quoted, name.substr(F.lit(2), F.length(name) - 2)).otherwise(
        F.lower(name)
    )


def matches_name_filter(
    name: ColumnOrName, name_filter: str | None, use_like: bool = False
) -> Column:
    """Match a stored name against the normalized filter by equality or LIKE. None matches all."""
    if name_filter is None:
        return F.lit(True)
    normalized_filter = normalize_identifier(F.lit(name_filter))
    return (
        F.like(name, normalized_filter)
        if use_like
        else as_column(name) == normalized_filter
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only spaces. Null input returns null."""
    return F.trim(text) == ""


def is_null_or_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or blank."""
    return as_column(text).isNull() | is_blank(text)


def is_too_long(name: ColumnOrName) -> Column:
    """Check whether the name exceeds the server's maximum identifier length."""
    return F.length(name) > settings.MAX_NAME_LENGTH


def is_group_name(name: ColumnOrName) -> Column:
    """Check whether a normalized name is a reserved group name."""
    return as_column(name).isin(*settings.GROUPS)


def is_invalid_role_name(name: ColumnOrName) -> Column:
    """Check whether a normalized name is invalid for registering a user or team."""
    return is_null_or_blank(name) | is_too_long(name) | is_group_name(name)


def group_for_role_kind(role_kind: ColumnOrName) -> Column:
    """Return the group name for a role kind, or null if the kind is unknown."""
    kind = as_column(role_kind)
    return F.when(
        kind.isin(*settings.ROLE_KINDS), F.concat(F.lit(settings.GROUP_PREFIX), kind)
    )


def strip_schema(qualified_name: ColumnOrName) -> Column:
    """Return the substring after the first dot, or the whole name if it has no dot."""
    return F.substr(qualified_name, F.instr(qualified_name, ".") + 1)


def extract_schema_name(qualified_name: ColumnOrName) -> Column:
    """Extract the schema from ``schema.name`` or ``"Some.Schema".name``; null if unqualified."""
    name = as_column(qualified_name)
    quoted_schema_regex = r'\A"([^"]*)"\.'
    return F.when(
        ~name.startswith('"'),
        F.when(name.contains("."), F.substring_index(name, ".", 1)),
    ).when(
        name.rlike(quoted_schema_regex), F.regexp_extract(name, quoted_schema_regex, 1)
    )
