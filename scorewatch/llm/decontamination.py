"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every word n-gram of every benchmark item. A single pass over a document finds, at each word,
the longest n-gram ending there that also occurs in an item. The corpus is never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.arrays import merge_spans, text_udf, remove_spans
from scorewatch.llm.frames import checkpoint_to_parquet, unwrap_rows, wrap_rows

RESULT_COLUMNS = ("n_words", "n_hit", "longest_match", "item_ids", "spans", "dropped")
_MATCH_SCHEMA = (
    "struct<n_words long, n_hit long, longest_match long, item_ids array<string>, hits array<array<int>>,"
    " spans array<struct<start long, end long>>, text string>"
)

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces. Byte offsets are preserved.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def _tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMALISATION_TABLE).split()


class SuffixAutomaton:
    """Word-level generalised suffix automaton over benchmark items.

    A state represents the n-grams that share the same end positions. ``depth`` is the length of its longest n-gram,
    and ``link`` is its suffix link, the state of the longest suffix it does not represent. ``windows`` lists, as
    (length, item ids), the match windows that are suffixes of the state's longest n-gram.
    """

    def __init__(self, items: Sequence[tuple[str | None, list[bytes]]], window: int):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.depth = [0], [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.windows = self._index_windows(items, window)

    def _new_state(self, depth: int, link: int, transitions: dict[bytes, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning a deeper one if needed."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._new_state(
            self.depth[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self.depth[state] + 1, 0, {})
        while word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if self.moves[state][word] != new_state:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _index_windows(
        self, items: Sequence[tuple[str | None, list[bytes]]], window: int
    ) -> list[tuple]:
        direct_windows: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, words in items:
            length, state = min(window, len(words)), 0
            for end, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.depth[self.link[state]] >= length:
                    state = self.link[state]
                if end >= length:
                    direct_windows[state][length].add(item_id)
        windows = [()] * len(self.moves)
        for state in sorted(range(1, len(windows)), key=self.depth.__getitem__):
            windows[state] = windows[self.link[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int, set]]:
        """Yield (start, end, length of the longest match ending there, item ids) for each matching window."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        min_length = self.shortest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = depth[state]
            state = transitions[state].get(word, 0)
            if state:
                match_length += 1
                if match_length >= min_length:
                    for length, item_ids in self.windows[state]:
                        if length <= match_length:
                            yield end - length, end, match_length, item_ids


def _character_spans(
    text: str, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    offsets = [
        word.span()
        for word in re.finditer(
            "[^ ]+", text.encode().translate(_NORMALISATION_TABLE).decode()
        )
    ]
    return [(offsets[start][0], offsets[end - 1][1]) for start, end in word_spans]


def _find_matches(
    automaton: SuffixAutomaton, text: str | None, previous: dict | None
) -> dict:
    """Find the automaton's matches in ``text`` and merge them with the results from previous blocks."""
    previous = previous or {"hits": [], "item_ids": [], "longest_match": 0}
    words, hits, item_ids, longest_match = (
        _tokenize(text),
        previous["hits"],
        set(previous["item_ids"]),
        previous["longest_match"],
    )
    for start, end, match_length, matched_ids in automaton.matches(words):
        hits.append((start, end))
        item_ids |= matched_ids
        longest_match = max(longest_match, match_length)
    hits = merge_spans(hits)
    spans = _character_spans(text, hits) if hits else []
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in hits),
        "longest_match": longest_match,
        "item_ids": sorted(item_ids - {None}),
        "hits": hits,
        "spans": spans,
        "text": remove_spans(text, spans) if spans else None,
    }


def _match_benchmark_block(block_df: DataFrame, window: int) -> Column:
    """Return ``found`` updated with one benchmark block's matches. Each Python worker builds the automaton once."""
    broadcast = block_df.sparkSession.sparkContext.broadcast(
        {"items": [tuple(item) for item in block_df.collect()]}
    )

    def match_benchmark(texts: list, previous_results: list) -> list[dict]:
        cache = broadcast.value
        if "automaton" not in cache:
            cache["automaton"] = SuffixAutomaton(
                [(item_id, _tokenize(text)) for item_id, text in cache["items"]], window
            )
        return [
            _find_matches(cache["automaton"], text, previous)
            for text, previous in zip(texts, previous_results, strict=True)
        ]

    return text_udf(match_benchmark, _MATCH_SCHEMA, 1 << 20)("row.text", "found")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_coverage: float = 0.5,
    block_bytes: int = 2 << 20
) -> DataFrame:
    """Remove passages that match ``benchmark`` (item_id, text) from ``docs``. All input rows are returned.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match must span at least
    ``window`` words or an entire shorter item. Matches are removed from ``text``, and these columns are appended:

    - ``n_words``, ``n_hit`` and ``longest_match``: total words, matched words and the longest match length (0 if none);
    - ``item_ids``: ids of the matched items, as sorted strings;
    - ``spans``: the removed spans, as half-open code-point offsets into the original text;
    - ``dropped``: true if over ``max_coverage`` of the words matched, so the document should be excluded from training.

    The benchmark is sized first and broadcast in blocks of about ``block_bytes``, with one pass over the corpus
    per block. An automaton uses about 100 times its block's size in memory in each Python worker.

    Null or empty texts have no words and are left unchanged. Items with no words match nothing, items with a null id
    are removed but not listed, and duplicate item ids are listed once. Duplicate rows get identical results.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)

    df = wrap_rows(docs, *RESULT_COLUMNS).select(
        "row", F.lit(None).cast(_MATCH_SCHEMA).alias("found")
    )
    for block_index in range(num_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        df = (checkpoint_to_parquet(df) if block_index else df).select(
            "row", _match_benchmark_block(block_df, window).alias("found")
        )

    matches = F.col("found")
    dropped = (matches["n_hit"] > matches["n_words"] * max_coverage).alias("dropped")
    result_cols = (matches[name].alias(name) for name in RESULT_COLUMNS[:-1])
    return unwrap_rows(df, F.coalesce("found.text", "row.text"), *result_cols, dropped)
