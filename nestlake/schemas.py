"""Declared schemas of the four raw document kinds.

Documents are read with these schemas instead of inferring one per load:
inference costs an extra pass over the input and makes the table's type
depend on which values happen to be present (an always-null field would
become a string).  Keys outside a schema are ignored on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _array(element) -> ArrayType:
    return ArrayType(element, True)


# A link to another resource: its name and the URL whose second-to-last
# path segment is the target's id.
LINK = _struct(("name", StringType()), ("url", StringType()))

CREATURE_DOC = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("order", LongType()),
    ("weight", LongType()),
    ("height", LongType()),
    ("is_default", BooleanType()),
    ("location_area_encounters", StringType()),
    ("base_experience", LongType()),
    ("species", LINK),
    ("abilities", _array(_struct(("ability", LINK)))),
    ("forms", _array(LINK)),
    ("game_indices", _array(_struct(("version", LINK)))),
    ("held_items", _array(_struct(("item", LINK)))),
    (
        "moves",
        _array(
            _struct(
                ("move", LINK),
                (
                    "version_group_details",
                    _array(_struct(("move_learn_method", LINK), ("version_group", LINK))),
                ),
            )
        ),
    ),
    (
        "past_types",
        _array(
            _struct(
                ("generation", LINK),
                ("types", _array(_struct(("slot", LongType()), ("type", LINK)))),
            )
        ),
    ),
    ("stats", _array(_struct(("stat", LINK), ("base_stat", LongType()), ("effort", LongType())))),
    ("types", _array(_struct(("slot", LongType()), ("type", LINK)))),
)

TYPE_DOC = _struct(
    ("id", LongType()),
    ("name", StringType()),
    (
        "damage_relations",
        _struct(("double_damage_from", _array(LINK)), ("double_damage_to", _array(LINK))),
    ),
)

TRIGGER_DOC = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("names", _array(_struct(("language", LINK), ("name", StringType())))),
)

# One set of conditions under which a species evolves into a chain node.
EVOLUTION_DETAIL = _struct(
    ("gender", LongType()),
    ("held_item", LINK),
    ("item", LINK),
    ("known_move", LINK),
    ("known_move_type", LINK),
    ("location", LINK),
    ("min_affection", LongType()),
    ("min_beauty", LongType()),
    ("min_happiness", LongType()),
    ("min_level", LongType()),
    ("needs_overworld_rain", BooleanType()),
    ("party_species", LINK),
    ("party_type", LINK),
    ("relative_physical_stats", LongType()),
    ("time_of_day", StringType()),
    ("trade_species", LINK),
    ("trigger", LINK),
    ("turn_upside_down", BooleanType()),
)

# Names of the link fields of an evolution detail, in schema order.
DETAIL_LINK_FIELDS = [f.name for f in EVOLUTION_DETAIL.fields if f.dataType == LINK]

CHAIN_MAX_DEPTH = 3


def chain_node(depth: int, max_depth: int = CHAIN_MAX_DEPTH) -> StructType:
    """Schema of an evolution-chain node at ``depth`` (1 is the root).

    A struct type cannot refer to itself, so the recursive tree is unrolled
    to ``max_depth`` levels; the deepest level has no ``evolves_to``.
    """
    fields = [
        ("species", LINK),
        ("is_baby", BooleanType()),
        ("evolution_details", _array(EVOLUTION_DETAIL)),
    ]
    if depth < max_depth:
        fields.append(("evolves_to", _array(chain_node(depth + 1, max_depth))))
    return _struct(*fields)


CHAIN_DOC = _struct(
    ("id", LongType()),
    ("baby_trigger_item", LINK),
    ("chain", chain_node(1)),
)

STAMP_FIELD = StructField("dtinsert", TimestampType(), True)

# Document schema per fetch-log kind, and the raw table each kind loads into.
DOC_SCHEMAS = {
    "creature": CREATURE_DOC,
    "type": TYPE_DOC,
    "evolution-trigger": TRIGGER_DOC,
    "evolution-chain": CHAIN_DOC,
}

RAW_TABLES = {
    "creature": "creature_raw",
    "type": "type_raw",
    "evolution-trigger": "trigger_raw",
    "evolution-chain": "chain_raw",
}


def raw_schema(kind: str) -> StructType:
    """Schema of a raw table: the document fields plus the load stamp."""
    return StructType(list(DOC_SCHEMAS[kind].fields) + [STAMP_FIELD])
