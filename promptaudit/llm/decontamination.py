"""Detect benchmark contamination in training text by winnowing, using only Spark built-ins.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). The fingerprint of a span of words is its minimum k-gram hash. It depends only on
that span, so any document containing a benchmark window also contains the window's fingerprint.
A join on fingerprints produces candidates, which are expanded to the surrounding windows and
verified by comparing words. No occurrence is missed, and hash collisions cannot cause a match.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from promptaudit.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_keyed_texts,
    string_or_empty,
    read_corpus_table,
)
from promptaudit.llm.expressions import let, merge_ranges
from promptaudit.operators.lookup import broadcast_if_small
from promptaudit.sources.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Matches anything but ASCII punctuation, spaces and control characters. They are listed one by one
# because Java then uses a bitmap lookup, which is three times as fast as testing ranges.
_WORD = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `digest`, `n_hit`, `hit_spans` and `item_ids` per contaminated document.

    A window is `window_words` consecutive words of a benchmark `text`, or the whole item if it is
    shorter. ASCII punctuation separates words, and matching ignores ASCII case. `hit_spans` holds
    the maximal zero-based word ranges covered by matching windows, and `n_hit` counts those words.
    `item_ids` holds the distinct ids of the matched items as strings, sorted lexicographically.

    Null texts and texts without words never match. Items with a null id count toward matches but
    are omitted from `item_ids`. `gram_words` trades fewer fingerprints against more false-positive
    candidates and does not affect the results.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    spans = [row.span for row in windows.select("span").distinct().collect()] or [
        window_words
    ]
    grams_per_window = max(window_words - gram_words, 0) + 1
    hits = _document_fingerprints(
        select_keyed_texts(documents),
        spans,
        gram_words,
        grams_per_window + window_words,
    ).join(
        broadcast_if_small(_window_fingerprints(windows, spans, gram_words)),
        "fingerprint",
    )

    shift = col("shift")
    candidates = hits.withColumn(
        "shift", explode(lit(list(range(grams_per_window))))
    ).select(
        *DOC_KEY,
        (col("position") + shift).alias("start"),
        array_join(F.slice("context", shift + 1, col("extent")), " ").alias("passage"),
    )
    passages = windows.select(
        "item_id",
        array_join("words", " ").alias("passage"),
        F.size("words").alias("length"),
    )
    matched_positions = sequence("start", col("start") + col("length") - 1)
    return (
        candidates.join(broadcast_if_small(passages), "passage")
        .groupBy(*DOC_KEY)
        .agg(
            array_distinct(flatten(collect_set(matched_positions))).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select(
            *DOC_KEY,
            F.size("hit").cast("bigint").alias("n_hit"),
            merge_ranges(col("hit"), transform("hit", lambda pos: pos + 1)).alias(
                "hit_spans"
            ),
            "item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns and clean duplicates."""
    contaminated_keys = find_contamination(documents, benchmark, window_words).select(
        *DOC_KEY
    )
    return join_on_doc_key(
        documents, broadcast_if_small(contaminated_keys), how="left_anti"
    )


def _words(text: Column) -> Column:
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by combining its halves, which may overlap."""
    if width == 1:
        return values
    step = width // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(F.size(halves) - step, lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, 1 + step, count)
        return zip_with(left, right, lambda x, y: combine(x, y))

    return let(_sliding_reduce(values, width - step, combine), combine_halves)


def winnow(words: Column, span: int, gram: int) -> Column:
    """Return each selected `fingerprint` with the `position` of the first span that selects it.

    A k-gram can be selected by at most as many spans as there are k-grams per span. A minimum that
    persists longer must come from another k-gram with the same hash, so it is emitted again.
    """
    gram = min(gram, span)
    grams_per_span = span - gram + 1
    hashes = _sliding_reduce(
        transform(words, lambda word: xxhash64(word)), gram, xxhash64
    )

    def select_fingerprints(minima: Column) -> Column:
        def emit_if_new(minimum: Column, pos: Column) -> Column:
            changed = ~minimum.eqNullSafe(get(minima, pos - 1))
            entry = struct(pos.alias("position"), minimum.alias("fingerprint"))
            return when(changed | (minimum == get(minima, pos - grams_per_span)), entry)

        return array_compact(transform(minima, emit_if_new))

    return let(_sliding_reduce(hashes, grams_per_span, least), select_fingerprints)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as `words`, with the `span` used to winnow them.

    Short items need a shorter span to guarantee detection. Spans are successive halvings of
    `window_words`, so documents need only a few winnowing passes however much item lengths vary.
    """
    items = benchmark.select(
        col("item_id").cast("string"), _words(string_or_empty("text")).alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    item_windows = transform(
        starts, lambda start: F.slice("words", start, window_words)
    )
    span_sizes = [window_words >> shift for shift in range(window_words.bit_length())]
    span = coalesce(*(when(F.size("words") >= size, size) for size in span_sizes))
    windows = items.select("item_id", explode(item_windows).alias("words")).distinct()
    return windows.withColumn("span", span)


def _window_fingerprints(
    windows: DataFrame, spans: list[int], gram_words: int
) -> DataFrame:
    """Return the first `fingerprint` of each window, with the window's word count as `extent`.

    Rows are deduplicated on these two columns, so a phrase shared by thousands of items does not
    cause join fan-out.
    """
    words, span = col("words"), col("span")
    fingerprints = coalesce(
        *(when(span == size, winnow(words, size, gram_words)) for size in spans)
    )
    first_fingerprint = fingerprints[0].fingerprint.alias("fingerprint")
    return windows.select(first_fingerprint, F.size(words).alias("extent")).distinct()


def _document_fingerprints(
    texts: DataFrame, spans: list[int], gram_words: int, context_words: int
) -> DataFrame:
    """Return each document's fingerprints with the `context` words needed to verify a match."""
    fingerprints = concat(*(winnow(col("words"), span, gram_words) for span in spans))
    context = F.slice("words", col("position") + 1, context_words)
    return (
        texts.select(*DOC_KEY, _words(col("text")).alias("words"))
        .withColumn("selected", fingerprints)
        # With plain `inline`, Spark would winnow twice just to filter out empty arrays early.
        .select(*DOC_KEY, "words", inline_outer("selected"))
        .select(*DOC_KEY, "position", "fingerprint", context.alias("context"))
    )


def query_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and summarize the items hit."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    n_words = regexp_count(string_or_empty("text"), lit(_WORD)).cast("bigint")
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return join_on_doc_key(
        documents.withColumn("n_words", n_words), contamination
    ).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        isnotnull("n_hit").alias("contaminated"),
    )
