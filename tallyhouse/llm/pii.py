"""Detect personal data (PII) by bootstrapping from entities with a recognisable format.

Email addresses, access keys and similar entities are the seeds. Their context words become lexical
patterns, such as "reach me" before an identifier. Patterns and identifiers form a bipartite graph
that is scored iteratively (Agichtein and Gravano, 2000): a pattern's confidence comes from the
identifiers it matches, and an identifier's reliability from the trusted patterns around it. This
finds customer numbers, local phone formats and other identifiers that have no explicit rule. The
implementation uses only DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    pmod,
    product,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.text import first_matching_label
from tallyhouse.llm.columns import (
    ascii_lower,
    document_key,
    let,
    with_struct_fields,
    join_lookup,
)
from tallyhouse.llm.entities import ENTITIES, find_entity_spans, is_entity, is_secret
from tallyhouse.llm.spans import find_match_spans, replace_spans
from tallyhouse.operators.lookups import Lookup, enrich, keep_matching
from tallyhouse.sources.workspace import materialize

DISCOVERED_KIND = "identifier"
PII_KINDS = (*ENTITIES, DISCOVERED_KIND)

# Candidate identifiers: alphanumeric sequences containing a digit or @, joined by punctuation or,
# between digits, by spaces and parentheses.
CANDIDATE_PATTERN = (
    r"(?<![\w.%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])[+@]?[A-Za-z0-9]++"
    r"(?:(?:[._%+@/-]++|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[A-Za-z0-9]++)*+"
)
MIN_CANDIDATE_LENGTH = 6

_NON_LETTER_PATTERN = r"\P{L}+"

# Size, in 64-bit words, of the bitmap used to pre-filter the corpus for pattern phrases.
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a pattern is trusted.

    Attributes:
        iterations: maximum rounds of score propagation from identifiers to patterns and back.
        min_support: minimum number of distinct known identifiers the pattern must occur next to.
        min_confidence: minimum mean reliability of all its identifiers, smoothed by adding one
            unknown identifier.
        min_specificity: minimum fraction of the phrase's occurrences in the whole corpus that are
            next to an identifier. This filters out words that are merely common.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.4
    min_specificity: float = 0.1


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Add the PII ``spans`` (``start``, ``end`` and ``kind``), sorted by start and then kind.

    Spans cover the seed entities, plus every secret and every mention of a value discovered by a
    trusted pattern, both with kind ``identifier``. Null and empty texts have no spans, and long
    texts are not truncated. Duplicate rows get identical spans, and repeated occurrences of an
    identifier do not increase a pattern's support.

    Args:
        known: additional seeds in a ``value`` column, such as numbers from a customer database.
            Matching is case-insensitive. Nulls, duplicates and values that do not match
            ``CANDIDATE_PATTERN`` are ignored.
    """
    mentions = _flag_seed_mentions(docs, known)
    _, reliable_instances = _bootstrap_patterns(docs, mentions, config)
    pii_mentions = keep_matching(
        mentions.filter(~col("seed")), reliable_instances.select("instance")
    )
    pii_mentions = pii_mentions.unionByName(mentions.filter("seed AND NOT entity"))
    span = struct("start", "end", lit(DISCOVERED_KIND).alias("kind"))
    discovered_spans = materialize(
        pii_mentions.groupBy("key").agg(collect_set(span).alias("spans"))
    )
    joined_df = join_lookup(docs, document_key(), discovered_spans, copies=1)
    entity_spans = when(_may_contain_identifiers(), find_entity_spans(col("text")))
    spans = _sort_spans(flatten(array_compact(array(entity_spans, "spans"))))
    return with_struct_fields(joined_df, struct(spans), ["spans"])


def learn_patterns(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each trusted pattern's ``phrase``, ``side`` of the identifier and ``confidence``."""
    trusted_patterns, _ = _bootstrap_patterns(
        docs, _flag_seed_mentions(docs, known), config
    )
    return trusted_patterns


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    All documents are returned, and null text stays null.
    """
    nested_df = docs.select(struct("*").alias("row"), "doc_id", "text")
    redacted_text = replace_spans(col("text"), col("spans"), _placeholder)
    annotated_df = find_personal_data(nested_df, config, known)
    return annotated_df.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _bootstrap_patterns(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns, and each seed or discovered ``instance`` with its ``reliability``."""
    if config.iterations < 1:
        raise ValueError("bootstrapping needs at least one iteration")
    pattern_keys = ["side", "phrase"]
    edges = materialize(_build_instance_pattern_edges(docs, mentions, config))
    reliable_instances = (
        edges.filter("seed")
        .select("instance", lit(1.0).alias("reliability"))
        .distinct()
    )
    confidence = (F.sum("reliability") / (count("*") + 1)).alias("confidence")
    noisy_or = 1 - product(1 - col("confidence"))
    reliability = when(bool_or("seed"), 1.0).otherwise(noisy_or).alias("reliability")
    for _ in range(config.iterations):
        edges_by_pattern = enrich(
            edges, Lookup(reliable_instances, ["instance"])
        ).groupBy(*pattern_keys)
        trusted_patterns = materialize(
            edges_by_pattern.agg(confidence, count("reliability").alias("support"))
            .filter(col("support") >= config.min_support)
            .filter(F.round("confidence", 9) >= config.min_confidence)
        )
        if trusted_patterns.isEmpty():
            break
        instance_scores = (
            enrich(edges, Lookup(trusted_patterns, pattern_keys))
            .groupBy("instance")
            .agg(reliability)
        )
        reliable_instances = materialize(
            instance_scores.filter(col("reliability").isNotNull())
        )
    return trusted_patterns, reliable_instances


def _placeholder(span: Column) -> Column:
    return first_matching_label(
        {f"[{kind.upper()}]": span["kind"] == kind for kind in PII_KINDS}
    )


def _may_contain_identifiers() -> Column:
    return col("text").rlike("[0-9@]")


def _instance_hash() -> Column:
    return md5(ascii_lower(col("value").cast("string"))).alias("instance")


def _flag_seed_mentions(docs: DataFrame, known: DataFrame | None) -> DataFrame:
    """Materialize the mentions and flag each ``entity``, ``secret`` and known value as a ``seed``."""
    mentions = materialize(_extract_mentions(docs))
    matches_rule = col("entity") | col("secret")
    if known is None:
        return mentions.withColumn("seed", matches_rule)
    known_seeds = known.select(_instance_hash(), lit(True).alias("seed")).distinct()
    joined_df = enrich(mentions, Lookup(known_seeds, ["instance"]))
    return materialize(joined_df.withColumn("seed", coalesce("seed", matches_rule)))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each candidate's document key, offsets and ``patterns``, keeping only a hash of its value."""
    match_spans = inline(find_match_spans(col("text"), CANDIDATE_PATTERN))
    candidates = docs.filter(_may_contain_identifiers()).select(
        document_key().alias("key"), match_spans
    )

    def extract_patterns(side: str, ngram_sizes: tuple[int, ...]) -> Column:
        def build_pattern(words: Column, n: int) -> Column:
            phrase = concat_ws(" ", F.slice(words, -n if side == "before" else 1, n))
            pattern = struct(lit(side).alias("side"), phrase.alias("phrase"))
            return when(size(words) >= n, pattern)

        words = array_remove(split(ascii_lower(side), _NON_LETTER_PATTERN), "")
        return let(
            words,
            lambda context_words: array(
                *(build_pattern(context_words, n) for n in ngram_sizes)
            ),
        )

    context_patterns = array_compact(
        concat(extract_patterns("before", (1, 2)), extract_patterns("after", (2,)))
    )
    return candidates.filter(length("value") >= MIN_CANDIDATE_LENGTH).select(
        "key",
        "start",
        "end",
        _instance_hash(),
        is_entity(col("value")).alias("entity"),
        is_secret(col("value"), col("before")).alias("secret"),
        context_patterns.alias("patterns"),
    )


def _build_instance_pattern_edges(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct instance-pattern edges for patterns that are frequent and specific enough."""
    occurrences = mentions.select("instance", "seed", inline("patterns"))
    occurrences_by_edge = occurrences.groupBy("side", "phrase", "instance")
    edges = materialize(
        occurrences_by_edge.agg(
            bool_or("seed").alias("seed"), count("*").alias("count")
        )
    )
    pattern_totals = edges.groupBy("side", "phrase").agg(
        F.sum("count").alias("filled"), count("*").alias("instances")
    )
    words = split("phrase", " ")
    frequent_patterns = materialize(
        pattern_totals.filter(col("instances") >= config.min_support).withColumn(
            "hash", xxhash64(get(words, 0), get(words, 1))
        )
    )
    pattern_stats = frequent_patterns.join(
        _count_phrase_occurrences(docs, frequent_patterns), "hash"
    )
    specific_patterns = pattern_stats.filter(
        col("filled") >= config.min_specificity * col("count")
    )
    return keep_matching(
        edges.drop("count"), materialize(specific_patterns.select("side", "phrase"))
    )


def _count_phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the corpus ``count`` by ``hash`` of the given unigram and bigram phrases.

    A fixed-size bitmap pre-filters the corpus to avoid shuffling unrelated phrases. The result may
    include a few false positives.
    """
    slot = pmod(shiftright("hash", 6), lit(_BITMAP_WORDS)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = materialize(phrases.groupBy(slot).agg(bit_or(bit_mask).alias("bits")))
    words_df = docs.select(
        split(ascii_lower("text"), _NON_LETTER_PATTERN).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = words_df.select(
        inline(arrays_zip("words", next_words)).alias("word", "next")
    )
    bigram_hash = xxhash64("word", coalesce("next", lit("")))
    hashes = bigrams.select(explode(array(xxhash64("word"), bigram_hash)).alias("hash"))
    joined_df = hashes.select("hash", slot).join(broadcast(bitmap), "slot")
    return (
        joined_df.filter(col("bits").bitwiseAND(bit_mask) != 0).groupBy("hash").count()
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(PII_KINDS)), span["kind"])
        return struct(span["start"], kind_rank.alias("place"), span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]
