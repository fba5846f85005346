"""Pseudonymise personal data (PII) with realistic surrogates, using only built-in functions.

A surrogate is derived from a keyed hash of the entity and preserves its type, script and format; given names also
preserve gender. Within one run:

- an entity maps to the same surrogate across spellings and documents, which preserves coreference;
- distinct entities of the same kind never share a surrogate;
- no surrogate matches a real entity of that kind in the corpus. Given names are the exception: they are permuted
  within their list, since a large corpus contains all of them.

Colliding candidates are regenerated. The format is relaxed after several attempts, because a short format can run out
of unused values. Texts without an entity are never shuffled.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from relayscope.llm import entities
from relayscope.llm.expressions import let
from relayscope.operators.lanes import salted_lookup_join
from relayscope.scratch import materialize, materialize_measuring, materialize_result

_STRICT_ATTEMPTS = 6
_MAX_ATTEMPTS = 40
_SHA256_BLOCK_BYTES = 64


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104). The key must be at most one block long."""
    inner, outer = (
        lit(bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _surrogate_given_name(key: bytes, name: Column) -> Column:
    """Map a name to its successor in a keyed ordering of its list, so names never collide or map to themselves."""
    successors = {}
    for names in entities.GIVEN_NAMES:
        ordered = sorted(
            names,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        successors.update(zip(ordered, ordered[1:] + ordered[:1]))
    originals, surrogates = (
        split(lit(" ".join(items)), " ") for items in (successors, successors.values())
    )
    return try_element_at(map_from_arrays(originals, surrogates), name)


def _propose_surrogates(
    pending: DataFrame, reserved: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    """Propose a ``surrogate`` per entity, ``accepted`` unless reserved or also proposed for a smaller ``value``."""
    kind, value = col("kind"), col("value")
    seed = _hmac(key, concat_ws(" ", kind, lit(str(attempt)), value))
    generated = let(
        seed,
        lambda digest: entities.invent(
            kind, value, digest, max(0, attempt + 1 - _STRICT_ATTEMPTS)
        ),
    )
    surrogate = when(
        kind == entities.GIVEN_NAME, _surrogate_given_name(key, value)
    ).otherwise(generated)
    candidates = pending.select(kind, value, surrogate.alias("surrogate")).unionByName(
        reserved, allowMissingColumns=True
    )
    is_first = (
        row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(value.asc_nulls_first())
        )
        == 1
    )
    return candidates.withColumn("accepted", is_first).filter(value.isNotNull())


def build_surrogate_table(mentions: DataFrame, key: bytes | None = None) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``kind`` and ``value`` in ``mentions``."""
    digests = {
        f"digest_{part}": bit_xor(xxhash64(lit(part), "kind", "value"))
        for part in range(4)
    }
    pending, metrics = materialize_measuring(
        mentions.select("kind", "value").distinct(), **digests
    )
    key = hashlib.sha256(
        key or repr([metrics[name] for name in digests]).encode()
    ).digest()
    originals = pending.filter(col("kind") != entities.GIVEN_NAME).withColumnRenamed(
        "value", "surrogate"
    )
    assigned: list[DataFrame] = []
    for attempt in range(_MAX_ATTEMPTS):
        reserved = reduce(
            DataFrame.unionByName,
            [table.drop("value") for table in assigned],
            originals,
        )
        candidates = _propose_surrogates(pending, reserved, key, attempt)
        candidates, metrics = materialize_measuring(
            candidates, refused=count_if(~col("accepted"))
        )
        assigned.append(candidates.filter("accepted").drop("accepted"))
        if not metrics["refused"]:
            return reduce(DataFrame.unionByName, assigned)
        pending = candidates.filter(~col("accepted"))
    raise RuntimeError(
        f"{metrics['refused']} entities have no free surrogate after {_MAX_ATTEMPTS} attempts."
    )


def _surrogates_by_text(annotated: DataFrame, key: bytes | None) -> DataFrame:
    """Collect the entity ``replacements`` for each ``text_key``, sorted by mention ``index``."""
    exploded = annotated.select(
        "text_key", posexplode("mentions").alias("index", "mention")
    )
    mentions = exploded.select(
        "text_key", "index", "mention", "mention.kind", "mention.value"
    )
    mentions = mentions.filter(col("kind").isNotNull())
    matched = salted_lookup_join(
        mentions, build_surrogate_table(mentions, key), ["kind", "value"], "text_key"
    )
    formatted = concat(
        "mention.lead", entities.apply_mention_format(col("mention"), col("surrogate"))
    )
    replacement = struct("index", formatted.alias("text"), "kind")
    return matched.groupBy("text_key").agg(
        sort_array(collect_set(replacement)).alias("replacements")
    )


def _rewrite_text() -> Column:
    def keep_original(mention: Column, index: Column) -> Column:
        original = concat(mention["lead"], mention["shown"])
        return struct(
            index.alias("index"), original.alias("text"), mention["kind"].alias("kind")
        )

    false_positives = F.filter(
        transform("mentions", keep_original), lambda mention: mention["kind"].isNull()
    )
    mention_texts = sort_array(concat(false_positives, "replacements"))["text"]
    gaps = entities.text_between_mentions(col("row.text"))
    return concat_ws(
        "",
        zip_with(gaps, mention_texts, lambda gap, mention: concat_ws("", gap, mention)),
    )


def replace_personal_data(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` and list the kinds found, in order, in ``entities``, keeping all rows and columns.

    Detects e-mail, IP, MAC and English street addresses; phone, social security, card and IBAN numbers; passwords,
    access keys and names. Card and IBAN numbers must have a valid check digit.

    Pass a secret ``key`` to get stable surrogates across runs, except for those regenerated after a collision. The
    key can be recovered from query plans and event logs. By default it is derived from all entities in the corpus, so
    anyone with the raw corpus can reproduce a run, and the key is only as hard to guess as those entities.

    Null and empty texts are unchanged, and no text is truncated. Duplicate rows are kept and produce identical output.
    ``doc_id`` may be null, an existing ``entities`` column is overwritten, and empty input yields empty output.
    """
    may_have_pii = coalesce(col("text").rlike(entities.ENTITY_PATTERN), lit(False))
    text_key = unhex(
        sha2(concat(xxhash64("doc_id").cast("string"), lit(" "), "text"), 256)
    )
    annotation_cols = text_key.alias("text_key"), entities.find_mentions(
        col("text")
    ).alias("mentions")
    annotated = materialize(
        documents.filter(may_have_pii).select(
            struct("*").alias("row"), *annotation_cols
        )
    )
    replacements = materialize_result(
        documents.sparkSession, lambda: _surrogates_by_text(annotated, key)
    )
    empty_array = array().cast("array<string>")
    text = when(col("replacements").isNull(), col("row.text")).otherwise(
        _rewrite_text()
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("entities", coalesce(col("replacements.kind"), empty_array))
    )
    pseudonymised = annotated.join(replacements, "text_key", "left").select(
        inline(array(row))
    )
    return (
        documents.filter(~may_have_pii)
        .withColumn("entities", empty_array)
        .union(pseudonymised)
    )
