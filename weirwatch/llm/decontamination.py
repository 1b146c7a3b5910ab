"""Detect benchmark passages in training texts using spaced seeds and only built-in functions.

A seed is the hash of the words selected by the ones of a mask such as 1110111. Substituting a word
at a zero leaves the seed unchanged, so seeds find matches that an n-gram of equal weight misses.

1. Generate one seed per mask at every position of every text. Items shorter than a window use
   their own masks, which are applied only at the start of the item.
2. Discard nearly all training seeds with a fixed-size Bloom filter, without a shuffle.
3. Join the remaining seeds to the benchmark seeds, each with its surrounding words.
4. Compare the two texts word by word around each hit.
5. Compare passages shared by several items only once, then attribute each match to all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    array_size,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from weirwatch.llm.corpus import row_key, exclude_by_key
from weirwatch.operators.lookup import salted_join
from weirwatch.session import MaterializeFn, truncate_lineage, scratch_tables

# The filter has at most this many rows of two numbers, regardless of benchmark size.
BLOOM_FILTER_SLOTS = 1 << 22
BLOOM_FILTER_BIT_SHIFTS = (40, 46, 52, 58)
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# The only benchmark item columns needed to verify a match.
PASSAGE_COLUMNS = ("seed", "item_context", "width")


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: `window` consecutive words, of which up to `substitutions` may differ.

    Validates that the masks produce a seed for every such match. A shorter item must appear in
    full, with a proportional number of substitutions, rounded down: by default one for 7 to 12
    words, and none for fewer.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self):
        placements = [
            {shift + pos for pos in positions}
            for mask, positions in zip(self.masks, self.ones)
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks miss a copy whose words {changed} are changed."
                )

    @property
    def ones(self) -> list[list[int]]:
        """The word positions selected by each mask."""
        return [_get_mask_positions(mask) for mask in self.masks]

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum number of words a window can start before its seed."""
        return self.window - self.shortest

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in `width` consecutive words."""
        return self.substitutions * width // self.window

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return masks that guarantee a seed for every match of `width` words.

        For widths below a window, there is one mask per combination of substitutions in the first
        few words.
        """
        if width == self.window:
            return tuple(self.masks)
        positions = range(min(width, max(self.shortest, self.allowed(width) + 1)))
        return tuple(
            "".join("0" if pos in changed else "1" for pos in positions)
            for changed in combinations(positions, self.allowed(width))
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `first_word` and `matched_words` for each overlapping document `key` and `item_id`.

    Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation
    and spacing. An item shorter than the window, even a single word, must appear in full, with the
    substitutions that `OverlapConfig` allows. Null texts and texts without words match nothing.
    Items are identified by id, and a passage shared by several items counts for each of them.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        masks, seeds = _build_benchmark_seeds(benchmark, config)
        seeds = materialize(seeds.distinct())
        # Hash the set of items so that a text is joined to them once rather than once per seed.
        item_set_hash = bit_xor(xxhash64("item_id")).alias("holders")
        passages = materialize(seeds.groupBy(*PASSAGE_COLUMNS).agg(item_set_hash))
        items = salted_join(
            seeds, materialize(passages.dropDuplicates(["holders"])), PASSAGE_COLUMNS
        )

        matches = _find_matching_spans(
            docs, passages, masks, config, materialize
        ).groupBy("key", "holders")
        matches = materialize(matches.agg(collect_set("span").alias("spans")))
        item_matches = salted_join(
            matches, items.select("holders", "item_id"), ["holders"]
        )
        spans = item_matches.groupBy("key", "item_id").agg(
            sort_array(flatten(collect_list("spans"))).alias("spans")
        )
        first_word = col("spans")[0]["start"].alias("first_word")
        return truncate_lineage(
            spans.select(
                "key",
                "item_id",
                first_word,
                _count_covered_words("spans").alias("matched_words"),
            )
        )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a contamination result for each row of `docs`, using `find_benchmark_overlaps`.

    Returns `doc_id`, `contaminated`, `n_items`, and the `item_id`, `first_word` and `matched_words`
    of the longest overlap (ties go to the smallest item id). Texts are never truncated. Rows with
    a null or duplicate id are each evaluated on their own text, and other columns are ignored.
    Empty input returns no rows, and an empty benchmark flags nothing.
    """
    sort_key = struct(
        (-col("matched_words")).alias("unmatched"), "item_id", "first_word"
    )
    overlaps = find_benchmark_overlaps(docs, benchmark, config).groupBy("key")
    overlaps = overlaps.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("longest")
    )
    return salted_join(
        docs.select(row_key().alias("key")), overlaps, ["key"], "left"
    ).select(
        col("key.id").alias("doc_id"),
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "longest.item_id",
        "longest.first_word",
        zeroifnull(-col("longest.unmatched")).alias("matched_words"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that `detect_contamination` would not flag, with all columns."""
    with scratch_tables(docs.sparkSession) as materialize:
        masks, seeds = _build_benchmark_seeds(benchmark, config)
        matches = _find_matching_spans(
            docs,
            materialize(seeds.select(*PASSAGE_COLUMNS).distinct()),
            masks,
            config,
            materialize,
        )
        return exclude_by_key(docs, truncate_lineage(matches.select("key").distinct()))


def _build_benchmark_seeds(
    benchmark: DataFrame, config: OverlapConfig
) -> tuple[list[str], DataFrame]:
    """Return the masks a benchmark needs, and its seeds as `item_id` plus `PASSAGE_COLUMNS`."""
    items = _hash_words(benchmark.select(col("item_id").alias("key"), "text"), config)
    items = items.withColumn("width", least("n_words", lit(config.window)))
    widths = sorted({*items.agg(collect_set("width")).first()[0], config.window} - {0})
    masks = sorted({mask for width in widths for mask in config.masks_for(width)})
    seeds = _generate_seeds(items, masks, config).filter(
        _is_valid_item_seed(masks, widths, config)
    )
    seeds = seeds.withColumn("item_context", _seed_context(config))
    return masks, seeds.select(col("key").alias("item_id"), *PASSAGE_COLUMNS)


def _find_matching_spans(
    docs: DataFrame,
    passages: DataFrame,
    masks: Sequence[str],
    config: OverlapConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the `passages` row, document `key` and `span` for each matching window."""
    doc_seeds = _generate_seeds(
        _hash_words(docs.select(row_key().alias("key"), "text"), config), masks, config
    )
    candidates = _apply_bloom_filter(doc_seeds, passages)
    candidates = materialize(
        candidates.select(
            "key", "position", "seed", _seed_context(config).alias("context")
        )
    )

    hits = salted_join(candidates, passages, ["seed"])
    windows = hits.select("*", explode(_matching_shifts(config)).alias("shift"))
    start = col("position") + col("shift") - config.reach
    span = struct(start.alias("start"), (start + col("width")).alias("end"))
    return windows.select(*passages.columns, "key", span.alias("span"))


def _hash_words(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each text's `key`, `n_words` and `words`, its word hashes null-padded at both ends."""
    words = array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), "")
    padding = array_repeat(lit(None).cast("bigint"), config.reach)
    hashes = concat(padding, transform(words, lambda word: xxhash64(word)), padding)
    hashed = texts.select("key", hashes.alias("words"))
    return hashed.withColumn("n_words", array_size("words") - 2 * config.reach)


def _generate_seeds(
    hashed: DataFrame, masks: Sequence[str], config: OverlapConfig
) -> DataFrame:
    """Generate one row per `position` and mask, with the `mask` index and the `seed`.

    Rows are generated and filtered within one codegen stage, so `words` is never copied. Masks are
    passed as data so that the generated code does not grow with the number of masks.
    """
    max_position = col("n_words") - min(map(len, masks))
    with_positions = hashed.withColumn(
        "position", explode(when(max_position >= 0, sequence(lit(0), max_position)))
    )
    mask_positions = list(map(_get_mask_positions, masks))
    with_masks = with_positions.select(
        "*", posexplode(lit(mask_positions)).alias("mask", "ones")
    )
    offset = col("position") + config.reach
    words = (
        get("words", offset + get("ones", i))
        for i in range(max(map(len, mask_positions)))
    )
    # Use explode so the seed is hashed once, not again in each predicate that references it.
    return with_masks.withColumn("seed", explode(array(xxhash64("mask", *words))))


def _is_valid_item_seed(
    masks: Sequence[str], widths: Sequence[int], config: OverlapConfig
) -> Column:
    """Check that a seed uses a mask for its item's width and, for short items, is at position 0."""
    is_valid_mask = lit(False)
    for width in widths:
        mask_indices = [masks.index(mask) for mask in config.masks_for(width)]
        is_valid_mask |= (col("width") == width) & col("mask").isin(mask_indices)
    max_position = when(
        col("width") == config.window, col("n_words") - config.shortest
    ).otherwise(0)
    return is_valid_mask & (col("position") <= max_position)


def _seed_context(config: OverlapConfig) -> Column:
    """Return the slice of words covering every window that contains the seed."""
    return F.slice("words", col("position") + 1, config.reach + config.window)


def _apply_bloom_filter(doc_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the document seeds that occur in `passages`, plus a few false positives."""
    slot = col("seed").bitwiseAND(BLOOM_FILTER_SLOTS - 1)
    bit_masks = (
        expr(f"1L << int(seed >>> {shift} & 63)") for shift in BLOOM_FILTER_BIT_SHIFTS
    )
    bits = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom = passages.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits"))
    is_set = (slot == col("slot")) & (bits.bitwiseAND(bitwise_not("bits")) == 0)
    return doc_seeds.join(broadcast(bloom), is_set, "left_semi")


def _matching_shifts(config: OverlapConfig) -> Column:
    """Return the start offsets of the matching windows within a hit's context."""
    max_substitutions = get(
        lit([config.allowed(width) for width in range(config.window + 1)]), "width"
    )
    # A position outside either text costs more than any window's substitution limit.
    costs = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: coalesce(
            (doc_word != item_word).cast("int"), lit(config.window)
        ),
    )

    def filter_shifts(word_costs: Column) -> Column:
        def window_cost(shift: Column) -> Column:
            return aggregate(
                F.slice(word_costs, shift + 1, "width"), lit(0), lambda acc, x: acc + x
            )

        return F.filter(
            sequence(lit(0), lit(config.reach)),
            lambda shift: window_cost(shift) <= max_substitutions,
        )

    # Passing the costs through a lambda computes them once rather than once per window.
    return flatten(transform(array(costs), filter_shifts))


def _count_covered_words(spans: str) -> Column:
    """Count the words covered by the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        added = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + added).alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(spans, initial, merge_span)["words"]
