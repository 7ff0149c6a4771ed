"""Dictionary encoding of RDF triples, using the four sections of HDT (Fernández et al., 2013).

Terms that are both subject and object are numbered first, so one id means the same term in both
positions. Subject-only and object-only ids each continue from there; predicates have their own id space.
Within a section, ids are contiguous and follow UTF-8 byte order.

Every table has a ``part`` column. Parts are numbered independently but in the same jobs, so
encoding many stores takes no more passes than encoding one.

A term's ``use_count`` is its number of occurrences in the statements, including duplicates. It doesn't affect
results, but determines the partition count for lookups and identifies hot keys that would overload one task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from stowline.functions.text import evaluate_once
from stowline.operators import keyed
from stowline.operators.keyed import skew_join, estimate_partition_count
from stowline.operators.ordering import with_global_row_number
from stowline.storage.workspace import materialize

SECTIONS_BY_POSITION = {
    "subj": ("shared", "subject"),
    "pred": ("predicate",),
    "obj": ("shared", "object"),
}
ID_COLUMNS = {"subj": "subj_id", "pred": "pred_id", "obj": "obj_id"}

# One bit flag per position in which a term can occur, and the bitmask for each section.
_SUBJECT, _OBJECT, _PREDICATE = 1, 2, 4
_SECTION_ROLE_MASKS = {
    "shared": _SUBJECT | _OBJECT,
    "subject": _SUBJECT,
    "object": _OBJECT,
    "predicate": _PREDICATE,
}

# A term is frequent if its share of all occurrences is at least its entry's share of this byte budget,
# which guarantees that all frequent terms fit within the budget.
_FREQUENT_TERM_BYTES = 1 << 20
_ENTRY_BYTES = 64
_SALTS_PER_TASK = 32


def build_dictionary(triples: DataFrame) -> DataFrame:
    """Build a dictionary (part, dict_section, term, term_id, use_count) from triples (part, subj, pred, obj).

    The triples may contain duplicates.
    """
    occurrences = (
        struct(col(position).alias("term"), lit(role).alias("roles"))
        for position, role in (
            ("subj", _SUBJECT),
            ("pred", _PREDICATE),
            ("obj", _OBJECT),
        )
    )
    return _assign_term_ids(
        triples.select("part", inline(array(*occurrences)), lit(1).alias("use_count"))
    )


def merge_dictionaries(dictionaries: DataFrame) -> DataFrame:
    """Merge several dictionaries into one (part 0) without scanning the triples."""
    roles = coalesce(
        *(
            when(col("dict_section") == name, mask)
            for name, mask in _SECTION_ROLE_MASKS.items()
        )
    )
    return _assign_term_ids(
        dictionaries.select(
            lit(0).alias("part"), "term", roles.alias("roles"), "use_count"
        )
    )


def encode(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace subj, pred and obj with subj_id, pred_id and obj_id."""
    encoded = _map_through_dictionary(
        triples, dictionary, ["part"], "term", "term_id", ("obj", "subj")
    )
    return encoded.withColumnsRenamed(ID_COLUMNS)


def decode(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the term columns subj, pred and obj to encoded triples.

    Subjects are joined last, which clusters the triples by subject and improves downstream compression. If the
    literals total more bytes than the subjects, objects are joined last instead, to avoid shuffling their text.
    """
    section = col("dict_section")
    size = _use_count() * octet_length("term")
    size_delta = when(section == "object", size).when(
        section.isin(*SECTIONS_BY_POSITION["subj"]), -size
    )
    has_long_objects = dictionary.agg(F.sum(size_delta) > 0).first()[0]
    positions = ("subj", "obj") if has_long_objects else ("obj", "subj")
    ids = triples.withColumns(
        {position: col(name) for position, name in ID_COLUMNS.items()}
    )
    return _map_through_dictionary(
        ids, dictionary, ["part"], "term_id", "term", positions
    )


def reencode_triples(
    triples: DataFrame, old_dicts: DataFrame, new_dict: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Re-encode triples from ``old_dicts``, each identified by the ``scope`` columns, to ``new_dict``.

    Only the dictionaries are joined on text. The triples stay integer-encoded throughout.
    """
    is_predicate = (col("dict_section") == "predicate").alias("is_predicate")
    new_ids = new_dict.select("term", is_predicate, col("term_id").alias("new_id"))
    id_map = skew_join(
        old_dicts.select("*", is_predicate), new_ids, ["term", "is_predicate"]
    )
    id_map = materialize(id_map.drop("term", "is_predicate"))
    ids = triples.withColumnsRenamed(
        {name: position for position, name in ID_COLUMNS.items()}
    )
    reencoded = _map_through_dictionary(
        ids, id_map, scope, "term_id", "new_id", ("obj", "subj")
    )
    return reencoded.withColumnsRenamed(ID_COLUMNS)


def partition_by_id_range(
    triples: DataFrame, dictionary: DataFrame, *scope: str
) -> DataFrame:
    """Split encoded triples into bounded range partitions, so deduplicating and sorting need no further shuffle."""
    num_partitions = estimate_partition_count(
        triples.sparkSession, _sum_use_counts(dictionary) // len(ID_COLUMNS)
    )
    return triples.repartitionByRange(num_partitions, *scope, *ID_COLUMNS.values())


def count_terms(dictionary: DataFrame) -> DataFrame:
    """Count the distinct subjects, predicates, objects and shared terms in each part."""
    section = col("dict_section")
    return dictionary.groupBy("part").agg(
        count_if(section.isin(*SECTIONS_BY_POSITION["subj"])).alias("subject_count"),
        count_if(section.isin(*SECTIONS_BY_POSITION["pred"])).alias("predicate_count"),
        count_if(section.isin(*SECTIONS_BY_POSITION["obj"])).alias("object_count"),
        count_if(section == "shared").alias("shared_count"),
    )


def _assign_term_ids(occurrences: DataFrame) -> DataFrame:
    roles, row_number = col("roles"), col("place")
    terms = occurrences.groupBy("part", "term", roles == _PREDICATE).agg(
        bit_or(roles).alias("roles"), F.sum(_use_count()).alias("use_count")
    )
    ranked = with_global_row_number(
        terms.select("part", "roles", "term", "use_count"),
        ["part", "roles", "term"],
        "place",
    )
    section_offsets = ranked.groupBy("part").agg(
        count_if(roles == _SECTION_ROLE_MASKS["shared"]).alias("shared_count"),
        *(
            F.min(when(roles == mask, row_number)).alias(name)
            for name, mask in _SECTION_ROLE_MASKS.items()
        ),
    )
    offset = coalesce(
        *(when(roles == mask, col(name)) for name, mask in _SECTION_ROLE_MASKS.items())
    )
    section = coalesce(
        *(when(roles == mask, name) for name, mask in _SECTION_ROLE_MASKS.items())
    )
    first_id = when(roles.isin(_SUBJECT, _OBJECT), col("shared_count") + 1).otherwise(1)
    return skew_join(ranked, materialize(section_offsets), ["part"]).select(
        "part",
        section.alias("dict_section"),
        "term",
        (row_number - offset + first_id).alias("term_id"),
        "use_count",
    )


def _use_count() -> Column:
    """Return ``use_count``, defaulting to 1 because it is null in stores saved without counts."""
    return coalesce("use_count", lit(1))


def _sum_use_counts(dictionary: DataFrame) -> int:
    return dictionary.agg(F.sum(_use_count())).first()[0] or 0


def _map_through_dictionary(
    triples: DataFrame,
    dictionary: DataFrame,
    scope: Sequence[str],
    from_col: str,
    to_col: str,
    positions: Iterable[str],
) -> DataFrame:
    """Look up the predicates, then the other ``positions`` in an order chosen to avoid shuffling long objects.

    Frequent terms are broadcast. Nearly all triples have a frequent predicate, so that lookup shuffles only the rest.
    """
    columns = triples.columns
    total_uses = _sum_use_counts(dictionary)
    entry_bytes = _ENTRY_BYTES + (
        octet_length("term") if "term" in (from_col, to_col) else lit(0)
    )
    is_frequent = _use_count() >= entry_bytes * (total_uses / _FREQUENT_TERM_BYTES)
    for position in ("pred", *positions):
        join_keys = [position, *scope]
        entries = dictionary.filter(
            col("dict_section").isin(*SECTIONS_BY_POSITION[position])
        )
        frequent, rare = (
            entries.filter(condition).select(
                *scope, col(from_col).alias(position), col(to_col).alias("translated")
            )
            for condition in (is_frequent, ~is_frequent)
        )
        if position == "pred":
            unmatched = triples.join(broadcast(frequent), join_keys, "left_anti")
            joined = triples.join(broadcast(frequent), join_keys).unionByName(
                skew_join(unmatched, rare, join_keys)
            )
        else:
            joined = _join_terms_with_salting(
                triples, frequent, rare, join_keys, total_uses // len(ID_COLUMNS)
            )
        triples = joined.withColumn(position, col("translated")).select(columns)
    return triples


def _join_terms_with_salting(
    triples: DataFrame,
    frequent: DataFrame,
    rare: DataFrame,
    join_keys: list[str],
    max_rows: int,
) -> DataFrame:
    """Inner-join triples to their dictionary entries. ``max_rows`` is an upper bound on the number of triples.

    Rows with a frequent term are resolved by broadcast, then given a null term and salted across all partitions.
    The term is the first of the ``join_keys``, so each partition comes out sorted by it, which compresses well.
    """
    num_partitions = estimate_partition_count(triples.sparkSession, max_rows)
    is_rare = isnull("known")
    prejoined = triples.join(
        broadcast(frequent.withColumnRenamed("translated", "known")), join_keys, "left"
    )
    salt = when(is_rare, 0).otherwise(
        pmod(F.hash(*ID_COLUMNS), lit(num_partitions * _SALTS_PER_TASK))
    )
    salted = prejoined.withColumns(
        {"salt": salt, join_keys[0]: when(is_rare, col(join_keys[0]))}
    )
    # The optimiser would remove a plain literal from the join keys and then reshuffle both sides.
    unsalted = rare.withColumn("salt", evaluate_once(lit(0)))
    if max_rows > keyed.ROWS_PER_TASK:
        salted, unsalted = (
            side.repartition(num_partitions, *join_keys, "salt")
            for side in (salted, unsalted)
        )
    joined = salted.join(unsalted, [*join_keys, "salt"], "left")
    return joined.withColumn("translated", coalesce("known", "translated")).filter(
        isnotnull("translated")
    )
