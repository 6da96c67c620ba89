"""JSON payload helpers: validity, arrays of conditions and flattening nested structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json_object(body: Column | str) -> Column:
    """True when the text is a complete JSON object.

    ``json_object_keys`` is NULL for invalid or truncated JSON and for any
    top-level value that is not an object; ``from_json`` alone would return a
    partial struct for a truncated body. It stops at the end of the object,
    though, so text after that is found by placing the body inside another one.
    """
    col = F.col(body) if isinstance(body, str) else body
    wrapped = F.json_object_keys(F.concat(F.lit('{"v":'), col, F.lit(',"end":1}')))
    alone = wrapped == F.array(F.lit("v"), F.lit("end"))
    return F.coalesce(F.json_object_keys(col).isNotNull() & alone, F.lit(False))


def is_json_array(body: Column | str) -> Column:
    """True when the text is a complete JSON array with nothing after it."""
    col = F.col(body) if isinstance(body, str) else body
    wrapped = F.json_object_keys(F.concat(F.lit('{"v":'), col, F.lit(',"end":1}')))
    alone = wrapped == F.array(F.lit("v"), F.lit("end"))
    return F.coalesce(F.json_array_length(col).isNotNull() & alone, F.lit(False))


def first_element(array: Column | str) -> Column:
    """First element of an array, NULL when the array is empty or NULL.

    Used instead of ``array[0]``, which raises on an empty array in ANSI mode,
    and instead of ``explode``, which would multiply the parent row.
    """
    col = F.col(array) if isinstance(array, str) else array
    return F.get(col, 0)


def flatten_columns(
    schema: T.StructType, sep: str = "_", prefix: tuple[str, ...] = (), root: Column | None = None
) -> list[Column]:
    """One column per leaf of a nested struct, named by its path joined with ``sep``.

    Leaves are listed in schema order. A NULL struct yields NULL in all its
    leaves. Two paths that flatten to the same name are rejected.
    """
    out: list[Column] = []
    names: set[str] = set()

    def walk(st: T.StructType, path: tuple[str, ...], parent: Column | None) -> None:
        for field in st.fields:
            here = path + (field.name,)
            col = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, here, col)
            else:
                name = sep.join(here)
                if name in names:
                    raise ValueError(f"flattened column name {name!r} occurs twice")
                names.add(name)
                out.append(col.alias(name))

    walk(schema, prefix, root)
    return out
