"""Hash tables stored in a column, for constant-time code lookups.

Spark map lookups are linear scans, so their cost grows with the size of the map. A dictionary
here is an array of small maps (buckets), and a code's hash selects the bucket to search.
"""

from __future__ import annotations

CODES_PER_MAP = 4


def build_dictionary(entries: str) -> str:
    """Return SQL that builds a dictionary from an array of structs with unique ``code`` values.

    Each entry is encoded as a bigint, with its bucket in the high 32 bits and its 1-based index in
    the low 32 bits. These are sorted together with an index-0 sentinel per bucket, which places
    each bucket's entries between two sentinels. Null input yields null.
    """
    sorted_keys = """sort_array(concat(
        transform(sequence(0L, maps), slot -> shiftleft(slot, 32)),
        transform(listed, (entry, at) -> shiftleft(pmod(hash(entry.code), maps), 32) + at + 1)))"""
    bindings = {
        "listed": entries,
        "maps": f"array_size(listed) div {CODES_PER_MAP} + 1",
        "places": f"transform({sorted_keys}, number -> int(number & {2**32 - 1}))",
        "marks": "filter(sequence(1, array_size(places)), at -> element_at(places, at) = 0)",
    }
    bucket_indices = "slice(places, marks[slot] + 1, marks[slot + 1] - marks[slot] - 1)"
    dictionary = f"""transform(sequence(0, int(maps) - 1), slot -> map_from_entries(
        transform({bucket_indices}, at -> struct(listed[at - 1].code, listed[at - 1]))))"""
    # SQL expressions have no local variables; binding to a lambda argument evaluates a value once.
    for name, expr in reversed(bindings.items()):
        dictionary = f"transform(array({expr}), {name} -> {dictionary})[0]"
    return dictionary


def lookup_entry(dictionary: str, code: str) -> str:
    """Return SQL that looks up a code's entry, yielding null if the code is null or not found."""
    return f"get({dictionary}, pmod(hash({code}), array_size({dictionary})))[{code}]"
