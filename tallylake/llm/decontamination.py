"""Detect benchmark contamination, including copies with different numbers, names and units.

Documents and benchmark items are normalized to templates, in which every number, name and unit is
replaced by a typed placeholder, or *slot*. Sliding windows over the templates are hash-joined. The
windows that a document shares with an item at the same offset form an *alignment*, which is valid
if its slot values map consistently: a value repeated in the item is repeated in the document, and
vice versa. For example, "Tom has 3 kg; Tom eats 1 kg" matches "Ana has 8 lb; Ana eats 2 lb".

A window with too few fixed (non-slot) tokens is not selective enough to use as a join key. It is
joined on the template of a longer surrounding *span*, which has enough fixed tokens or covers the
whole item. It is also joined on its literal values, to catch exact copies of number sequences.

Only built-in Spark functions are used. Windows are filtered to candidate matches during the
document scan.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.operators.key_filter import bloom_filter_join, apply_bloom_filter
from tallylake.sources.scratch import materialize, materialize_with_metrics

# English number words, and common units of length, mass, volume, time, currency and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
UNITS = """
    mm cm km ft yd mi meter meters metre metres kilometer kilometers kilometre kilometres inch
    inches foot feet yard yards mile miles mph
    mg kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros franc francs
    % ° percent degree degrees""".split()

# ASCII letters are listed first so that most characters skip the Unicode category lookup.
_TOKEN_PATTERN = r"[a-z\p{L}][a-z\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%°]"
_DOCUMENT_KEY = ("doc_id", "variant")
# Templates encode slots as these even numbers and fixed tokens as odd numbers.
_NUMBER, _UNIT, _NAME = 0, 2, 4
# Offsets of a span's start, end and first fixed token, relative to the start of its window.
# All are null for a window that is joined on its literal values.
_SPAN_COLUMNS = ("span_start", "span_end", "span_fixed")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item is treated as a single window.
        least_fixed: Minimum number of fixed tokens per span; spans are extended to reach it. An
            item with fewer is treated as a single span, provided it has at least one and reaches
            the minimum with each slot counted as half a token. Items with fewer tokens in total
            are ignored, as they could match by chance.
        consistency: Minimum ratio of distinct slot values on each side of an alignment to
            distinct (item value, document value) pairs.
        least_tokens: Number of item tokens that the alignments must jointly cover for a match.
        least_share: Fraction of item tokens to cover, as an alternative to ``least_tokens``.
        max_broadcast_windows: Maximum number of benchmark windows to broadcast. Larger
            benchmarks use a shuffle join, with the same result.
    """

    window: int = 8
    least_fixed: int = 4
    consistency: float = 0.8
    least_tokens: int = 13
    least_share: float = 0.7
    max_broadcast_windows: int = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and its matches as ``leaks``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds the ``item_id``, the
    number (``n_tokens``) and fraction (``coverage``) of item tokens matched, and whether any slot
    values differ (``reparameterised``). Any capitalised word is treated as a name. Punctuation and
    whitespace are ignored, and items also match in lower, upper or title case. Null and empty texts
    on either side never match. Duplicate items count once, while different texts with the same id
    are matched separately.
    """
    joined = skew_join(
        docs.select(*_document_key_columns()),
        _find_leaks(docs, benchmark, config),
        _DOCUMENT_KEY,
        "left",
    )
    return joined.selectExpr(
        "doc_id", "leaks IS NOT NULL AS contaminated", "nvl(leaks, array()) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item and return the rest unchanged."""
    contaminated_keys = materialize(
        _find_leaks(docs, benchmark, config).select(*_DOCUMENT_KEY)
    )
    keyed_docs = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    return bloom_filter_join(
        keyed_docs, contaminated_keys, _DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _document_key_columns() -> tuple[Column, Column]:
    """Return the document key: ``doc_id`` and a text hash to distinguish rows sharing an id."""
    return F.col("doc_id"), F.xxhash64("text").alias("variant")


def _encode_template_token(token: Column, lowered: Column) -> Column:
    """Encode a slot as its type code, and any other token as an odd hash of its lowercase form."""
    starts_with_digit = token.between("0", chr(ord("9") + 1))
    slot_type = F.when(lowered.isin(UNITS), _UNIT).otherwise(_NUMBER)
    return (
        F.when(lowered.isin(*NUMBER_WORDS, *UNITS), slot_type)
        .when(starts_with_digit, _NUMBER)
        .when((token != lowered) & (token != F.upper(token)), _NAME)
        .otherwise(F.xxhash64(lowered).bitwiseOR(1))
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase tokens (``lowered``) and their encoded ``template``."""
    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("lowered", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "lowered", _encode_template_token))
        .drop("text", "tokens")
    )


def _explode_windows(templates: DataFrame, size: int) -> DataFrame:
    """Return one row per sliding window of ``size`` tokens, with its template hash as ``pattern``.

    ``layout`` is a bitmask of the window's fixed tokens. Each token is hashed once, so hashing a
    window only combines a few integers. Rows reference the full text's ``template`` and
    ``lowered`` arrays, which a union or shuffle would copy for every window.
    """
    starts = f"posexplode(slice(template, 1, greatest(size(template) - {size - 1}, 0)))"
    token_codes = [f"template[start + {offset}]" for offset in range(size)]
    layout = " | ".join(
        f"shiftleft({code} & 1, {offset})" for offset, code in enumerate(token_codes)
    )
    return templates.selectExpr("*", f"{starts} AS (start, first)").selectExpr(
        *templates.columns,
        "start",
        f"{size} AS size",
        f"xxhash64({', '.join(token_codes)}) AS pattern",
        f"{layout} AS layout",
    )


def _slice_window(column_name: str) -> Column:
    return F.slice(column_name, F.col("start") + 1, F.col("size"))


def _join_hash() -> Column:
    """Return a window's join key: a hash of its span's template, or of its values if no span."""
    span = F.expr(
        "slice(template, greatest(start + span_start, 0) + 1, span_end - span_start)"
    )
    value_hash = F.when(F.isnull("span_start"), F.xxhash64(_slice_window("lowered")))
    return value_hash.otherwise(F.xxhash64("size", "span_start", span)).alias("hash")


def _build_base_spans(windows: DataFrame, least_fixed: int) -> DataFrame:
    """Use each window as its own span, leaving the span null if it has too few fixed tokens."""
    is_selective = F.bit_count("layout") >= least_fixed
    span = (
        F.when(is_selective, 0),
        F.when(is_selective, F.col("size")),
        F.lit(None).cast("int"),
    )
    return windows.withColumns(dict(zip(_SPAN_COLUMNS, span)))


def _build_extended_spans(windows: DataFrame, least_fixed: int) -> DataFrame:
    """Explode each window with too few fixed tokens into the minimal spans that have enough.

    A partial copy may end on either side of the window, so every possible extension is generated.
    """
    fixed_positions = (
        "filter(sequence(0, size(template) - 1), place -> template[place] & 1 = 1)"
    )
    minimal_spans = f"""transform(
        sequence(
            greatest(size(filter(fixed, place -> place < size)) - {least_fixed}, 0),
            least(size(filter(fixed, place -> place < 0)), size(fixed) - {least_fixed})),
        nth -> struct(
            least(fixed[nth], 0) AS span_start,
            greatest(fixed[nth + {least_fixed - 1}] + 1, size) AS span_end,
            fixed[nth] AS span_fixed))"""
    full_item_span = """array(struct(
        -start AS span_start, size(template) - start AS span_end, fixed[0] AS span_fixed))"""
    spans = f"""CASE
        WHEN size(fixed) >= {least_fixed} THEN {minimal_spans}
        WHEN size(fixed) > 0 AND size(fixed) + size(template) >= {2 * least_fixed} THEN {full_item_span}
        END"""
    return (
        windows.filter(F.bit_count("layout") < least_fixed)
        .withColumn(
            "fixed", F.expr(f"transform({fixed_positions}, place -> place - start)")
        )
        .selectExpr("*", f"inline({spans})")
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build windows for each item and its case variants, since casing affects name detection."""
    items = benchmark.select("item_id", F.col("text").alias("written")).distinct()
    # Title case turns every word into a name slot, so its extended spans would match any headline.
    extendable_cases = F.col("written"), F.lower("written"), F.upper("written")
    cases = F.array_distinct(F.array(*extendable_cases, F.initcap("written")))
    case_variants = items.withColumn("text", F.explode(cases)).select(
        F.struct("item_id", F.xxhash64("written").alias("variant")).alias("item"),
        "text",
        F.col("text").isin(*extendable_cases).alias("has_words"),
    )
    with_counts = case_variants.withColumn(
        "item_tokens", F.regexp_count("text", F.lit(_TOKEN_PATTERN))
    )
    window_size = F.least(F.coalesce("item_tokens", F.lit(0)), F.lit(config.window))
    with_counts, metrics = materialize_with_metrics(
        with_counts, sizes=F.collect_set(window_size)
    )
    least_fixed = max(config.least_fixed, 1)
    sizes = sorted(
        {config.window, *(size for size in metrics["sizes"] if size >= least_fixed)}
    )
    templates = _build_templates(with_counts)
    strategies = (_build_base_spans, templates), (
        _build_extended_spans,
        templates.filter("has_words"),
    )
    windows = (
        build_spans(
            _explode_windows(texts.filter(window_size == size), size),
            config.least_fixed,
        ).select(
            _join_hash(),
            "pattern",
            "layout",
            *_SPAN_COLUMNS,
            "item",
            "item_tokens",
            "size",
            F.col("start").alias("item_start"),
            _slice_window("template").alias("kinds"),
            _slice_window("lowered").alias("item_values"),
        )
        for size in sizes
        for build_spans, texts in strategies
    )
    return reduce(DataFrame.union, windows).distinct()


def _find_candidate_windows(
    templates: DataFrame, item_windows: DataFrame, size: int, use_broadcast: bool
) -> DataFrame:
    """Return candidate document windows of the given size, with their join key as ``hash``.

    A window whose pattern occurs in the benchmark is tried with every benchmark span for its layout.
    """
    item_windows = item_windows.filter(item_windows.size == size)

    def prefilter_by_key(df: DataFrame, key: str) -> DataFrame:
        if use_broadcast:
            return df.join(F.broadcast(item_windows.select(key)), key, "left_semi")
        return apply_bloom_filter(df, item_windows.select(key), [key])

    windows = prefilter_by_key(_explode_windows(templates, size), "pattern")
    spans = F.broadcast(item_windows.select("layout", *_SPAN_COLUMNS).distinct())
    candidates = windows.join(spans, "layout").filter(
        "span_fixed IS NULL OR start + span_start >= 0 AND start + span_end <= size(template)"
        " AND get(template, start + span_fixed) & 1 = 1"
    )
    values = _slice_window("lowered").alias("values")
    return prefilter_by_key(
        candidates.select(*_DOCUMENT_KEY, "start", _join_hash(), values), "hash"
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, config),
        windows=F.count("*"),
        sizes=F.collect_set("size"),
    )
    use_broadcast = metrics["windows"] <= config.max_broadcast_windows
    sizes = metrics["sizes"] or [config.window]
    templates = _build_templates(docs.select(*_document_key_columns(), "text"))
    windows_by_size = (
        _find_candidate_windows(templates, item_windows, size, use_broadcast)
        for size in sizes
    )
    windows = reduce(DataFrame.union, windows_by_size)

    slots = F.expr(
        "filter(arrays_zip(kinds, item_values, values), slot -> slot.kinds & 1 = 0)"
    )
    alignments = (
        skew_join(windows, item_windows, ["hash"])
        .groupBy(
            *_DOCUMENT_KEY, "item", "item_tokens", F.expr("start - item_start AS shift")
        )
        .agg(
            _collect_distinct_elements(slots).alias("slots"),
            _collect_distinct_elements(
                F.expr("sequence(item_start, item_start + size - 1)")
            ).alias("covered"),
        )
    )
    distinct_counts = (
        F.size(F.array_distinct(f"slots.{side}")) for side in ("item_values", "values")
    )
    pair_count = F.size(
        F.array_distinct(F.arrays_zip("slots.item_values", "slots.values"))
    )
    matches = (
        alignments.filter(
            F.least(*distinct_counts) >= F.round(pair_count * config.consistency, 9)
        )
        .groupBy(*_DOCUMENT_KEY, "item", "item_tokens")
        .agg(
            F.size(_collect_distinct_elements(F.col("covered"))).alias("n_tokens"),
            F.expr("bool_or(slots.item_values != slots.values) AS reparameterised"),
        )
        .withColumn("coverage", F.col("n_tokens") / F.col("item_tokens"))
    )
    is_leak = (matches.n_tokens >= config.least_tokens) | (
        matches.coverage >= config.least_share
    )
    leak = F.struct("item.item_id", "n_tokens", "coverage", "reparameterised")
    by_document = matches.filter(is_leak).groupBy(*_DOCUMENT_KEY)
    return by_document.agg(F.sort_array(F.collect_list(leak)).alias("leaks"))


def _collect_distinct_elements(array_column: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Groups cover one document-item pair."""
    return F.array_distinct(F.flatten(F.collect_set(array_column)))
