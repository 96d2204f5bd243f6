"""Spelling variants: words that differ in one letter from a much commoner word.

Two words that are one inserted, deleted or replaced letter apart have nearly the same
letter counts: by groups of letters, one count may be one higher (a surplus) and one may be one lower
(a deficit).  A trie arranges the words by their counts, one group a level.  A search goes
through it depth first for all its words at once; a word follows a branch while its budget, one
surplus and one deficit, lasts.  The words of the leaves are then verified letter by letter.

The trie is cut into blocks that tasks search.  Branches with few words are a block; only the
branches above them (at most ``BRANCHES`` on each level) are known to all tasks, to send
each word to the blocks it may have near words in.  Each pair meets once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize

#: Letters that are counted together: the commoner ones alone, first; other letters are the last group.
GROUPS = ("e", "n", "i", "t", "h", "a", "r", "o", "s", "l", "du", "bg", "cm", "fkp", "")
#: Runs of these letters are words; A to Z count as small letters.
LETTERS = "A-Za-zÀ-ÿ"

LENGTH, TIMES, RATIO = 5, 3, 2
#: Words that a task searches, at least; more in larger vocabularies, so that there are at most so many branches.
BLOCK, BRANCHES = 20_000, 20_000
#: A branch with no more words than this is searched as one leaf.
LEAF = 64
#: Texts whose words are counted together before they are sent on.
COUNTED = 2000
#: Words and leaf words compared at once.
PAIRS = 1 << 20

BITS = 4  # of a count; higher counts are cut, which brings words closer and never apart
DEPTH = len(GROUPS)


def spelling_variants(
    docs: DataFrame, text: str = "text", length: int = LENGTH, times: int = TIMES, ratio: float = RATIO
) -> DataFrame:
    """Per word: word, form, root, n, n_near, form_n.

    Words are runs of ``LETTERS`` with A to Z in lower case, of at least ``length`` letters and seen at
    least ``times`` (``n``) in all texts.  Of the ``n_near`` words one letter away, the
    commonest (of equally common ones the first in code-point order) is the ``form``, if it is at least ``ratio`` times as common,
    and ``form_n`` its count.  ``root`` follows the forms to the last one; a word without a
    form is its own root.  Null texts have no words; other columns are ignored.
    """
    counts = word_counts(docs, text).where((F.length("word") >= length) & (F.col("n") >= times))
    words = materialize(counts.withColumn("counts", _letter_counts()("word")))
    near = near_words(words).select(F.col("word").alias("of"), "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))
    common = F.col("form_n") >= F.col("n") * ratio
    forms = materialize(
        words.join(near, F.col("word") == F.col("of"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"),
        )
    )
    roots = _follow(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    found = forms.join(roots.select(F.col("word").alias("of"), "root"), F.col("word") == F.col("of"), "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of all texts and how often it occurs (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, COUNTED):
                texts = pc.ascii_lower(batch.column(0).slice(first, COUNTED))  # leaves other letters alone
                seen = pc.value_counts(pc.split_pattern_regex(texts, f"[^{LETTERS}]+").flatten())
                words, n = seen.flatten()
                real = pc.not_equal(words, "")  # what a text begins or ends with, if it isn't a word
                yield pa.record_batch([words.filter(real), n.filter(real)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: word, their number ``n_near`` and the ``best``, the commonest (``less`` is its count, negated).

    ``words`` has different words, their ``n`` and their letter ``counts``.
    """
    total = words.count()
    limit = max(BLOCK, total // BRANCHES)
    levels = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level")
    branch = F.expr(f"shiftright(counts, cast({BITS} * ({DEPTH} - level) AS int))").alias("branch")
    sizes = words.groupBy("counts").agg(F.count("*").alias("words")).select("words", levels, "counts").select("words", "level", branch)
    large = sizes.groupBy("level", "branch").agg(F.sum("words").alias("words")).where(F.col("words") > limit).collect()
    # Words with the same counts can't be told apart by the trie, so a block of too many is dealt over several parts.
    inner = {(r.level, r.branch): -(-r.words // limit) for r in large}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("counts").to_numpy()
            for level, branch, parts, row in _blocks(counts, inner):
                own, sent = counts[row] >> BITS * (DEPTH - level) == branch, batch.take(pa.array(row))
                for part in range(parts):
                    at_home = own & (row % parts == part)
                    yield pa.record_batch(
                        [*sent.columns, pa.array(at_home), *[pa.array(np.full(len(row), x, np.int64)) for x in (level, branch, part)]],
                        [*batch.schema.names, "home", "level", "branch", "part"],
                    )

    dealt = words.select("word", "n", "counts").mapInArrow(
        deal, "word string, n bigint, counts bigint, home boolean, level bigint, branch bigint, part bigint"
    )
    found = dealt.groupBy("level", "branch", "part").applyInArrow(_search, "word string, near bigint, less bigint, best string")
    best = F.min(F.struct("less", F.col("best").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best)


def _letter_counts():
    """Column function: the letter counts of a word by group, ``BITS`` bits each, the first group in the highest."""
    group = {ord(letter): at for at, letters in enumerate(GROUPS) for letter in letters}
    of = np.array([group.get(code, DEPTH - 1) for code in range(256)])

    @F.arrow_udf("bigint")
    def counted(words: pa.Array) -> pa.Array:
        letters, _, size = _spelled(words.to_pylist())
        owner = np.repeat(np.arange(len(size)), size)
        counts = np.bincount(owner * DEPTH + of[letters], minlength=len(size) * DEPTH).reshape(-1, DEPTH)
        key = np.zeros(len(size), np.int64)
        for column in np.minimum(counts, (1 << BITS) - 1).T:
            key = key << BITS | column
        return pa.array(key)

    return counted


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words one after the other, and each word's first place and length."""
    size = np.array([len(w) for w in words], np.int64)
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.cumsum(size) - size, size


def _budget(rows: int) -> tuple[np.ndarray, np.ndarray]:
    return np.ones(rows, np.int8), np.ones(rows, np.int8)


def _spend(more: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words can afford a branch whose count is ``more`` than theirs, and what they have left."""
    go = np.flatnonzero((more <= surplus) & (-more <= deficit))
    return go, surplus[go] - np.maximum(more[go], 0), deficit[go] - np.maximum(-more[go], 0)


def _blocks(counts: np.ndarray, inner: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Level, branch and number of parts of each block, with the words that may have near words in it.

    A pair of words meets in the block of the one with the higher counts, so words go to no lower branch than their own.
    """
    todo = [(0, 0, np.arange(len(counts)), *_budget(len(counts)))]
    while todo:
        level, branch, row, surplus, deficit = todo.pop()
        if (level, branch) not in inner or level == DEPTH:
            yield level, branch, inner.get((level, branch), 1), row
            continue
        own = counts[row] >> BITS * (DEPTH - level - 1)
        count = (own & (1 << BITS) - 1).astype(np.int8)
        for step in range(max(int(count.min()) - 1, 0), min(int(count.max()) + 2, 1 << BITS)):
            go, *left = _spend(step - count, surplus, deficit)
            child = branch << BITS | step
            up = own[go] <= child
            if up.any():
                todo.append((level + 1, child, row[go][up], left[0][up], left[1][up]))


def _search(block: pa.Table) -> pa.Table:
    """Near words among those at home in a block and those sent to it; per word their number and the best."""
    words, n = block["word"].to_pylist(), block["n"].to_numpy()
    counts, home = block["counts"].to_numpy(), np.flatnonzero(block["home"].to_numpy())
    home = home[np.argsort(counts[home], kind="stable")]
    start, end = _ends(words)
    size = np.array([len(w) for w in words])
    links = []
    for row, stretch in _leaves(counts, counts[home]):
        leaf = home[stretch]
        for some in np.array_split(row, -(-len(row) * len(leaf) // PAIRS)):
            a, b = _screen(some, leaf, counts, start, end, size)
            links += [(x, y) for x, y in zip(a.tolist(), b.tolist()) if one_letter_apart(words[x], words[y])]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    # Words with the same counts find each other; of other pairs only one word searches.
    other = counts[pairs[:, 0]] != counts[pairs[:, 1]]
    pairs = np.concatenate([pairs, pairs[other][:, ::-1]])
    near = np.bincount(pairs[:, 0], minlength=len(words))
    best: dict[int, tuple[int, str]] = {}
    for x, y in pairs.tolist():
        found = (-int(n[y]), words[y])
        if x not in best or found < best[x]:
            best[x] = found
    return pa.table({
        "word": pa.array([words[x] for x in best], pa.string()),
        "near": pa.array(near[list(best)] if best else [], pa.int64()),
        "less": pa.array([less for less, _ in best.values()], pa.int64()),
        "best": pa.array([word for _, word in best.values()], pa.string()),
    })


def _leaves(counts: np.ndarray, sorted_counts: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Depth-first search: the trie's leaves, as stretches of its sorted words, and the words that reach them."""
    todo = [(0, 0, len(sorted_counts), np.arange(len(counts)), *_budget(len(counts)))]
    while todo:
        level, first, last, row, surplus, deficit = todo.pop()
        if last - first <= LEAF or level == DEPTH:
            if first < last:
                yield row, slice(first, last)
            continue
        shift = BITS * (DEPTH - level - 1)
        branches = sorted_counts[first:last] >> shift
        edges = np.append(np.flatnonzero(np.diff(branches, prepend=-1)), last - first)
        own = counts[row] >> shift
        count = (own & (1 << BITS) - 1).astype(np.int8)
        for begin, after in zip(edges[:-1].tolist(), edges[1:].tolist()):
            branch = branches[begin]
            go, *left = _spend(np.int8(branch & (1 << BITS) - 1) - count, surplus, deficit)
            up = own[go] <= branch
            if up.any():
                todo.append((level + 1, first + begin, first + after, row[go][up], left[0][up], left[1][up]))


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first eight letters of each word, and the last eight backwards, in one number each; the first letter is the lowest byte."""
    letters, begin, size = _spelled(words)
    start, end = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for i in range(8):
        long = size > i
        start[long] |= letters[begin[long] + i].astype(np.uint64) << np.uint64(8 * i)
        end[long] |= letters[(begin + size)[long] - 1 - i].astype(np.uint64) << np.uint64(8 * i)
    return start, end


def _equal_letters(x: np.ndarray) -> np.ndarray:
    """Number of equal letters before the first difference, from the XOR of two numbers of ``_ends``."""
    return np.bitwise_count(~x & (x - np.uint64(1))) >> 3


def _screen(row: np.ndarray, leaf: np.ndarray, counts, start, end, size) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and a leaf word that may be one letter apart, by their counts and their first and last eight letters."""
    own, other = counts[row][:, None], counts[leaf][None, :]
    different = own ^ other
    different |= different >> 1
    different |= different >> 2
    groups = np.bitwise_count(different & sum(1 << BITS * i for i in range(DEPTH)))
    a, b = np.nonzero((groups <= 2) & (own <= other))
    a, b = row[a], leaf[b]
    longer = np.maximum(size[a], size[b])
    same_start, same_end = _equal_letters(start[a] ^ start[b]), _equal_letters(end[a] ^ end[b])
    may = (np.abs(size[a] - size[b]) <= 1) & ((same_start + same_end + 1 >= longer) | (same_start == 8) | (same_end == 8))
    return a[may], b[may]


def one_letter_apart(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(one) > len(other):
        one, other = other, one
    if one == other or len(other) - len(one) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(one, other)) if x != y), len(one))
    return one[at + (len(one) == len(other)) :] == other[at + 1 :]


def _follow(forms: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word to the end; every step doubles the distance.

    Counts rise along the way, so there are no loops and few steps.
    """
    while True:
        ahead = forms.select(F.col("word").alias("of"), F.col("root").alias("next"))
        joined = materialize(forms.join(ahead, F.col("root") == F.col("of"), "left").select("word", "root", "next"))
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return forms
