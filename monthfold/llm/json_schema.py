"""Checking variant values against a JSON Schema with built-in column functions."""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping | bool
Check = Callable[[Column, Schema], Column]

# How the JSON text of a value of each type can begin.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
}
# Keywords that bound a figure: the type that they apply to, and the comparison.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_KEYWORDS = {
    *_BOUNDS,
    *"type enum const pattern allOf anyOf oneOf not if then else $ref $defs definitions".split(),
    *"items prefixItems uniqueItems required properties additionalProperties".split(),
    *"$schema $comment title description default examples format deprecated discriminator".split(),
}


def conforms(value: Column, schema: Schema) -> Column:
    """Whether a variant satisfies `schema`. A missing value satisfies none.

    A `$ref` may point to any part of the same schema. Raises ValueError for one that points
    elsewhere or leads back to itself, and for an unsupported keyword.
    """
    return _conforms(value, schema, root=schema, followed=())


def _conforms(
    value: Column, schema: Schema, root: Schema, followed: tuple[str, ...]
) -> Column:
    if isinstance(schema, bool):
        return value.isNotNull() & schema
    if unknown := sorted(schema.keys() - _KEYWORDS):
        raise ValueError(f"the schema keyword {unknown[0]} is not supported")

    text = F.to_json(value)
    check = partial(_conforms, root=root, followed=followed)
    number, string, items, fields = (
        F.try_variant_get(value, "$", kind)
        for kind in ("double", "string", "array<variant>", "map<string, variant>")
    )
    figures = dict(
        number=number,
        string=F.length(string),
        array=F.size(items),
        object=F.size(fields),
    )

    def is_a(kind: str) -> Column:
        if kind == "integer":
            return is_a("number") & (number == F.rint(number))
        return text.substr(1, 1).isin(*_FIRST_CHARS_BY_TYPE[kind])

    def equals(constant: object) -> Column:
        return text == F.to_json(F.parse_json(F.lit(json.dumps(constant))))

    checks = [value.isNotNull(), *_combinator_checks(value, schema, check)]
    if (pointer := schema.get("$ref")) is not None:
        if pointer in followed:
            raise ValueError(f"the schema {pointer} is recursive")
        checks.append(
            _conforms(
                value, _resolve_pointer(root, pointer), root, (*followed, pointer)
            )
        )
    if kinds := schema.get("type"):
        checks.append(_any(map(is_a, [kinds] if isinstance(kinds, str) else kinds)))
    if "enum" in schema:
        checks.append(_any(map(equals, schema["enum"])))
    if "const" in schema:
        checks.append(equals(schema["const"]))
    for keyword, (kind, holds) in _BOUNDS.items():
        if keyword in schema:
            checks.append(~is_a(kind) | holds(figures[kind], schema[keyword]))
    if "pattern" in schema:
        checks.append(~is_a("string") | string.rlike(schema["pattern"]))
    checks += [~is_a("array") | holds for holds in _array_checks(items, schema, check)]
    checks += [
        ~is_a("object") | holds for holds in _object_checks(fields, schema, check)
    ]
    return reduce(operator.and_, checks)


def _combinator_checks(
    value: Column, schema: Mapping, check: Check
) -> Iterator[Column]:
    satisfies = partial(check, value)
    yield from map(satisfies, schema.get("allOf", []))
    if "anyOf" in schema:
        yield _any(map(satisfies, schema["anyOf"]))
    if "oneOf" in schema:
        yield sum(
            (satisfies(option).cast("int") for option in schema["oneOf"]), F.lit(0)
        ) == 1
    if "not" in schema:
        yield ~satisfies(schema["not"])
    if "if" in schema:
        then, otherwise = (
            satisfies(schema.get(branch, True)) for branch in ("then", "else")
        )
        yield F.when(satisfies(schema["if"]), then).otherwise(otherwise)


def _array_checks(items: Column, schema: Mapping, check: Check) -> Iterator[Column]:
    leading = schema.get("prefixItems", [])
    for place, expected in enumerate(leading):
        yield (F.size(items) <= place) | check(F.get(items, place), expected)
    if "items" in schema:
        rest = F.slice(items, len(leading) + 1, F.size(items)) if leading else items
        yield F.forall(rest, lambda item: check(item, schema["items"]))
    if schema.get("uniqueItems"):
        texts = F.transform(items, lambda item: F.to_json(item))
        yield F.size(F.array_distinct(texts)) == F.size(items)


def _object_checks(fields: Column, schema: Mapping, check: Check) -> Iterator[Column]:
    named = schema.get("properties", {})
    for name in schema.get("required", []):
        yield F.map_contains_key(fields, name)
    for name, expected in named.items():
        yield fields[name].isNull() | check(fields[name], expected)
    if (others := schema.get("additionalProperties", True)) is not True:
        unnamed = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin([*named]))
        )
        yield F.forall(unnamed, lambda other: check(other, others))


def _resolve_pointer(root: Schema, pointer: str) -> Schema:
    document, *steps = pointer.split("/")
    part = root if document == "#" else None
    for step in steps:
        if isinstance(part, list):
            part = {str(place): entry for place, entry in enumerate(part)}
        name = step.replace("~1", "/").replace("~0", "~")
        part = part.get(name) if isinstance(part, Mapping) else None
    if not isinstance(part, Schema):
        raise ValueError(f"{pointer} is not a part of this schema")
    return part


def _any(options: Iterable[Column]) -> Column:
    return reduce(operator.or_, options, F.lit(False))
