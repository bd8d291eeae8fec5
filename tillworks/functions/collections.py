"""Array and map functions that tolerate null collections, null elements and duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    least,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillworks.functions import ColumnOrName


def size_or_missing(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or -1 if it is null, regardless of ANSI mode."""
    return coalesce(size(collection), lit(-1))


def sorted_entries(mapping: ColumnOrName) -> Column:
    """Convert a map to an array of (key, value) structs sorted by key, so it can be compared and grouped."""
    return sort_array(map_entries(mapping))


def map_from_arrays_keep_last(keys: ColumnOrName, values: ColumnOrName) -> Column:
    """Zip two arrays into a map sorted by key, truncating to the shorter array.

    Drops null keys and keeps the last value for duplicate keys; `map_from_arrays` fails in both cases.
    """
    pairs = zip_with(
        keys, values, lambda key, value: struct(key.alias("key"), value.alias("value"))
    )
    indexed_entries = transform(
        F.slice(pairs, 1, least(array_size(keys), array_size(values))),
        lambda pair, index: struct(
            pair["key"].alias("key"), index.alias("place"), pair.alias("pair")
        ),
    )
    ordered = sort_array(
        F.filter(indexed_entries, lambda entry: entry["key"].isNotNull())
    )
    # Wrap in a single-element array so the sort is evaluated once rather than once per entry.
    return map_from_entries(transform(array(ordered), _last_entry_per_key)[0])


def _last_entry_per_key(ordered: Column) -> Column:
    deduplicated = F.filter(
        ordered,
        lambda entry, index: ~entry["key"].eqNullSafe(get(ordered, index + 1)["key"]),
    )
    return deduplicated["pair"]


def merge_maps(base: ColumnOrName, overrides: Column) -> Column:
    """Merge two maps, giving `overrides` precedence on duplicate keys and treating a null `base` as empty."""
    base_only = map_filter(base, lambda key, _: ~map_contains_key(overrides, key))
    return coalesce(map_concat(base_only, overrides), overrides)
