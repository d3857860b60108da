"""Finding license notices anywhere in a text, also slightly reworded ones.

Notices are cut into pieces of a few word pairs, and texts into windows of nearly twice that size
which overlap by half, so that every piece of a quoted notice lies wholly inside some window. That
bounds their Jaccard similarity from below, and enough MinHash bands are used for such a pair to
collide almost surely. A collision whose window holds at least half the piece retrieves the notice
and the passage where it should be. The exact share of the notice's word pairs in it then decides,
provided that it holds the notice's name and version word for word.

Texts are read once. Windows and bands exist only inside that scan, against a broadcast index of a
bounded block of notices, and only retrieved passages are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.columns import (
    expand_struct_once,
    let,
    word_ngrams,
    map_sliding_windows,
    tokenize_words,
)
from holdfast.llm.license_notices import NOTICES, Notice
from holdfast.operators.frames import create_literal_df, union_by_name

SHINGLE_WORDS = 2

# A notice is cut into pieces of the largest of these numbers of shingles that it has.
PIECE_SIZES = (2, 8)

_BLOCK_CHARS = 2**18


@dataclass(frozen=True)
class ScanSettings:
    """How much of a notice a passage must contain, and how rarely retrieval may miss one."""

    min_containment: float = 0.8
    max_miss_rate: float = 1e-4
    rows_per_band: int = 2

    def least_similarity(self, piece_size: int) -> float:
        """Of a window and the best preserved piece of a notice that is just contained."""
        shared = math.ceil(self.min_containment * piece_size)
        return shared / (_window_size(piece_size) + piece_size - shared)

    def bands(self, piece_size: int) -> int:
        band_collides = self.least_similarity(piece_size) ** self.rows_per_band
        return math.ceil(math.log(self.max_miss_rate) / math.log1p(-band_collides))


def find_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] | DataFrame = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """A row per document and license found: `doc_id`, `license`, `containment`, `first_word`.

    `notices` may also be a table of `license` and `text`, such as whole license texts.

    Words are runs of letters and digits in any case, counted from 0. A match that another one in
    the document explains better is dropped, so `CC BY-NC` is not also reported as `CC BY`; equally
    good ones are all reported. Of several places, the best and then the first is given.

    Null and empty texts have no license. Rows that share an id, or have none, are reported as one
    document. Notices of one or two words must occur exactly, and no rows give no rows. Texts of any
    length are scanned whole, and other columns are ignored.
    """
    if isinstance(notices, DataFrame):
        notices = notices.select(*Notice._fields).dropna().toLocalIterator()
    matches = union_by_name(
        *(
            _scan_block(documents, block, settings)
            for block in _iter_notice_blocks(notices)
        )
    )
    quality = struct(
        "containment", (-col("first_word")).alias("earliness"), "found", "license"
    )
    best = matches.groupBy("doc_id", "notice").agg(F.max(quality).alias("best"))

    def unexplained(match: Column) -> Column:
        def explains(other: Column) -> Column:
            better = (F.size(other.found) > F.size(match.found)) | (
                other.containment > match.containment
            )
            return better & (F.size(array_except(match.found, other.found)) == 0)

        return ~exists("matches", explains)

    return (
        best.groupBy("doc_id")
        .agg(collect_list("best").alias("matches"))
        .select("doc_id", inline(F.filter("matches", unexplained)))
        .groupBy("doc_id", "license")
        .agg(F.max(struct("containment", "earliness")).alias("best"))
        .select(
            "doc_id",
            "license",
            "best.containment",
            (-col("best.earliness")).alias("first_word"),
        )
    )


def _iter_notice_blocks(
    notices: Iterable[Notice],
) -> Iterator[list[tuple[int, str, str]]]:
    """At least one list of numbered notices, each small enough for its index to be broadcast."""
    block, size = [], 0
    for number, notice in enumerate(notices):
        if block and size + len(notice.text) > _BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((number, *notice))
        size += len(notice.text)
    yield block


def _scan_block(
    documents: DataFrame, block: list[tuple[int, str, str]], settings: ScanSettings
) -> DataFrame:
    listed = create_literal_df(
        documents.sparkSession, block, "notice int, license string, text string"
    )
    marked = regexp_extract_all("text", lit(r"(?s)\[\[(.*?)]]"))
    required = transform(
        marked, lambda part: _pad_with_spaces(array_join(_tokenize(part), " "))
    )
    notices = listed.select(
        "notice", "license", required.alias("required"), _words_and_hashes()
    )
    passages = _retrieve_candidates(
        documents, _build_lsh_index(notices, settings), settings
    )
    all_shingles = array_distinct(word_ngrams(col("words"), SHINGLE_WORDS))
    wanted = notices.select("notice", "license", "required", all_shingles.alias("all"))

    def compare(shingles: Column) -> Column:
        def described(found: Column) -> Column:
            first_word = col("first") + array_position(shingles, get(found, 0)) - 1
            containment = F.size(found) / F.size("all")
            return struct(
                found.alias("found"),
                containment.alias("containment"),
                first_word.alias("first_word"),
            )

        return let(array_intersect(shingles, "all"), described)

    compared = let(
        let(split("passage", " "), lambda w: word_ngrams(w, SHINGLE_WORDS)), compare
    )
    matches = (
        passages.join(broadcast(wanted), "notice")
        .filter(
            forall(
                "required", lambda part: _pad_with_spaces(col("passage")).contains(part)
            )
        )
        .select("doc_id", "notice", "license", expand_struct_once(compared))
        .filter(col("containment") >= settings.min_containment)
    )
    short = notices.filter(F.size("words").between(1, SHINGLE_WORDS))
    return (
        matches
        if short.isEmpty()
        else union_by_name(matches, _find_exact_matches(documents, short))
    )


def _find_exact_matches(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Notices that are too short for a piece are looked up among all words and word pairs."""
    words = documents.select(
        "doc_id", expand_struct_once(struct(_tokenize(col("text")).alias("words")))
    )
    each_size = array(
        *(word_ngrams(col("words"), size + 1) for size in range(SHINGLE_WORDS))
    )
    wanted = notices.select(
        "notice", "license", array_join("words", " ").alias("phrase")
    )
    return (
        words.select("doc_id", explode(each_size).alias("phrases"))
        .select("doc_id", posexplode("phrases").alias("first_word", "phrase"))
        .join(broadcast(wanted), "phrase")
        .withColumns({"found": array("phrase"), "containment": lit(1.0)})
        .drop("phrase")
    )


def _pad_with_spaces(words: Column) -> Column:
    return concat(lit(" "), words, lit(" "))


def _tokenize(text: Column) -> Column:
    return tokenize_words(lower(text), r"[^\p{L}\p{N}]+")


def _build_lsh_index(notices: DataFrame, settings: ScanSettings) -> DataFrame:
    """The band keys of the pieces of each notice. A last piece overlaps the one before it."""
    n_shingles = F.size("hashes")
    size = col("piece_size")
    fitting = array_max(
        F.filter(lit(list(PIECE_SIZES)), lambda option: option <= n_shingles)
    )
    starts = transform(
        sequence(lit(0), n_shingles - 1, size),
        lambda start: least(start, n_shingles - size),
    )
    pieces = notices.withColumn("piece_size", fitting).withColumn(
        "start", explode(starts)
    )
    return _with_band_keys(pieces, size, settings).select(
        "band_key",
        "notice",
        col("start").alias("offset"),
        F.slice("hashes", col("start") + 1, size).alias("piece"),
        F.size("words").alias("notice_words"),
    )


def _retrieve_candidates(
    documents: DataFrame, index: DataFrame, settings: ScanSettings
) -> DataFrame:
    """The distinct passages around collisions, with room for words put in or left out."""
    size = col("piece_size")
    windows = (
        documents.select("doc_id", _words_and_hashes())
        .filter(F.size("hashes") > 0)
        .withColumn("piece_size", explode(lit(list(PIECE_SIZES))))
        .withColumn("start", explode(sequence(lit(0), F.size("hashes") - 1, size)))
    )
    window = F.slice("hashes", col("start") + 1, _window_size(size))
    hits = (
        _with_band_keys(windows, _window_size(size), settings).join(
            broadcast(index), "band_key"
        )
        # One everyday word pair can cause a collision. A quotation shares most of the piece.
        .filter(2 * F.size(array_except("piece", window)) <= size)
    )
    # Passages start on a grid, so that the many collisions of one quotation give few of them.
    slack = greatest(size, (col("notice_words") / 4).cast("int"))
    expected = col("start") - col("offset")
    first = greatest(expected - pmod(expected, slack) - slack, lit(0))
    passage = array_join(
        F.slice("words", first + 1, col("notice_words") + 4 * slack), " "
    )
    return hits.select(
        "doc_id", "notice", first.alias("first"), passage.alias("passage")
    ).distinct()


def _words_and_hashes() -> Column:
    def shingle_hash(*words: Column) -> Column:
        return shiftrightunsigned(xxhash64(*words), 33)

    def both(words: Column) -> Column:
        hashes = map_sliding_windows(words, SHINGLE_WORDS, shingle_hash)
        return struct(words.alias("words"), hashes.alias("hashes"))

    return expand_struct_once(let(_tokenize(col("text")), both))


def _with_band_keys(
    spans: DataFrame, width: Column, settings: ScanSettings
) -> DataFrame:
    """A row per MinHash band of the `width` shingle hashes from `start`.

    Each row of a band orders the hashes by their product with its own odd number, modulo 2**31.
    """
    draw = random.Random(0)
    rows = settings.rows_per_band
    counts = [
        settings.bands(n) if n in PIECE_SIZES else 0
        for n in range(max(PIECE_SIZES) + 1)
    ]
    numbers = [
        list(range(end - count, end)) for count, end in zip(counts, accumulate(counts))
    ]
    bands = nested_literal(numbers, "array<array<int>>")[col("piece_size")]
    odd = nested_literal(
        [draw.getrandbits(31) | 1 for _ in range(sum(counts) * rows)], "array<bigint>"
    )
    factors = {
        f"factor_{row}": _element_not_null(odd, col("band") * rows + row)
        for row in range(rows)
    }

    # Repeating a hash leaves a minimum as it is, so short spans repeat their last one.
    members = [f"hash_{place}" for place in range(_window_size(max(PIECE_SIZES)))]
    hashes = (
        _element_not_null(col("hashes"), least(col("start") + place, "last")).alias(
            name
        )
        for place, name in enumerate(members)
    )

    def band_key(size: int) -> Column:
        products = ([col(name) * col(factor) for name in members] for factor in factors)
        orders = ([value.bitwiseAND(2**31 - 1) for value in row] for row in products)
        return xxhash64("band", *(least(*row[: _window_size(size)]) for row in orders))

    # A join key that might be null would be computed a second time, just to test for that.
    cases = (
        when(col("piece_size") == size, band_key(size)) for size in PIECE_SIZES[:-1]
    )
    by_size = coalesce(*cases, band_key(PIECE_SIZES[-1]))
    return (
        spans.withColumn("last", least(col("start") + width, F.size("hashes")) - 1)
        .select("*", expand_struct_once(struct(*hashes)))
        .withColumn("band", explode(bands))
        .withColumns(factors)
        .withColumn("band_key", by_size)
    )


def _element_not_null(numbers: Column, index: Column) -> Column:
    """An item that is known to exist. Null checks would make the band loop too long for the JIT."""
    return coalesce(get(numbers, index), lit(0))


def _window_size[Size: (int, Column)](piece_size: Size) -> Size:
    return 2 * piece_size - 1
