"""JSON helpers that keep strict validity and document key order."""

from pyspark.sql import Column, functions as F

from .text import col


def strict_json(c) -> Column:
    """Variant of a text that holds exactly one JSON value, else null.

    Spark's parser stops after the first value, so '{"a":1} junk' would pass;
    wrapping the text in brackets and requiring a one-element array makes
    trailing text or a second value invalid."""
    wrapped = F.concat(F.lit("["), col(c), F.lit("]"))
    return F.when(F.json_array_length(wrapped) == 1,
                  F.try_variant_get(F.try_parse_json(wrapped), "$[0]", "variant"))


def json_kind(v) -> Column:
    """'object', 'array' or 'scalar' for a variant, 'invalid' when it is null."""
    v = col(v)
    sch = F.schema_of_variant(v)
    return (F.when(v.isNull(), "invalid")
            .when(sch.startswith("OBJECT"), "object")
            .when(sch.startswith("ARRAY"), "array")
            .otherwise("scalar"))


def array_elements(v, text) -> Column:
    """Elements of a JSON array as JSON texts, given the strict variant ``v`` of the
    text ``text``. Objects and arrays keep their key order; scalars are rendered as JSON
    (strings quoted). Null unless the value is an array.

    Both arrays are computed once per row and zipped, so no element re-parses the text."""
    v = col(v)
    variants = F.try_variant_get(v, "$", "array<variant>")
    texts = F.from_json(col(text), "array<string>")
    rendered = F.zip_with(variants, texts, lambda e, t: F.when(json_kind(e).isin("object", "array"), t)
                                                         .otherwise(F.to_json(e)))
    return F.when(json_kind(v) == "array", rendered)


def all_objects(v) -> Column:
    """True when the strict variant ``v`` is an array whose elements are all objects."""
    v = col(v)
    elems = F.try_variant_get(v, "$", "array<variant>")
    return (json_kind(v) == "array") & F.forall(elems, lambda e: json_kind(e) == "object")
