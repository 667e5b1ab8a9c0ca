"""Column-level helpers: JSON typing, text clean-up and calendar checks."""
from feedvet.functions.json import (
    JSON_TYPES,
    as_decimal,
    as_double,
    as_string,
    json_type,
    member,
    object_keys,
    variant_path,
)

__all__ = [
    "JSON_TYPES",
    "as_decimal",
    "as_double",
    "as_string",
    "json_type",
    "member",
    "object_keys",
    "variant_path",
]
