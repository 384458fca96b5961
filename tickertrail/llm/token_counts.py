"""Maintain exact token counts incrementally, without re-encoding whole documents after an edit.

Each text is split into leaves of a few hundred characters, only at positions that are pre-token
boundaries in any context, so its token count is the sum of the leaf counts. A segment tree stores
the character and token counts of every subtree. Locating the leaves affected by an edit and
updating the total both take logarithmic time.

The trees are ordinary columns. Persist them with the texts so that later cleaning passes only
re-encode the regions they change.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickertrail.llm.frames import pack_rows, make_text_udf, sanitized_text, unpack_rows
from tickertrail.llm.vocabulary import Vocabulary

LEAF_CHARS = 256
EDITS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, replacement: STRING>>"
# Pre-token boundaries that depend only on the two adjacent characters.
_SAFE_SPLIT_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[.,;:/)。，、])"
)
_TOKEN_TREE_TYPE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"
_TOKEN_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)


class SegmentTree:
    """Segment tree of character and token counts. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from ``(chars, tokens)`` leaves, zero-padded to a power of two."""
        capacity = 1 << max(0, len(leaves) - 1).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        tree._sum_ancestors(capacity, 2 * capacity - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace the leaves from ``first`` to ``last`` (inclusive) with ``leaves``."""
        n_slots = last + 1 - first
        if len(leaves) > n_slots:
            nodes = list(zip(self.chars, self.tokens))
            all_leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            rebuilt = self.over([leaf for leaf in all_leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        padded = leaves + [(0, 0)] * (n_slots - len(leaves))
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
        self._sum_ancestors(first, last)

    def _sum_ancestors(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by `apply_edits`.

    Null and empty texts have 0 tokens, and long texts are never truncated. Rows are processed
    independently, so duplicates get the same result. Existing output columns are overwritten, and
    empty input yields empty output.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        leaves_per_text = (
            _split_into_leaves(text, leaf_chars, vocabulary.encode)
            for text in texts.to_pylist()
        )
        return pa.array(
            [vars(SegmentTree.over(leaves)) for leaves in leaves_per_text],
            _TOKEN_TREE_ARROW_TYPE,
        )

    packed = pack_rows(
        docs,
        make_text_udf(build_trees, _TOKEN_TREE_TYPE)(sanitized_text()).alias("tree"),
    )
    return unpack_rows(
        packed, n_tokens=col("tree.tokens")[1].cast("bigint"), token_tree=col("tree")
    )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a table of ``doc_id``, ``start``, ``end`` and ``replacement``.

    All offsets refer to the current text, and spans within a document should not overlap. Edits are
    deduplicated and sorted by descending offset, so applying one does not shift the rest.
    """
    span_cols = [col(name).cast("bigint").alias(name) for name in ("start", "end")]
    sorted_edits = sort_array(collect_set(struct(*span_cols, "replacement")), asc=False)
    edits_by_doc = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    joined = pack_rows(docs, col("doc_id")).join(edits_by_doc, "doc_id", "left")
    return unpack_rows(joined, edits=col("edits"))


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply the ``edits`` column (`EDITS_TYPE`) to the output of `count_tokens` or a previous call.

    Updates ``text``, ``n_tokens`` and ``token_tree``, drops ``edits``, and adds the number of
    re-encoded characters as ``n_encoded_chars``. Edits are applied sequentially, each to the result
    of the previous one.

    Offsets are in code points, end-exclusive, and clamped to the text. A null replacement deletes
    the span, an edit with a null offset is skipped, and a null text is treated as empty. Rows
    without edits pass through.
    """
    arrow_type = pa.struct(
        {"text": pa.string(), "tree": _TOKEN_TREE_ARROW_TYPE, "work": pa.int64()}
    )

    def apply_row_edits(text: str, tree: dict, edits: list[dict]) -> dict:
        tree, total_encoded = SegmentTree(**tree), 0
        for edit in edits:
            if edit and edit["start"] is not None and edit["end"] is not None:
                text, n_encoded = _apply_edit(
                    text, tree, edit, leaf_chars, vocabulary.encode
                )
                total_encoded += n_encoded
        return {"text": text, "tree": vars(tree), "work": total_encoded}

    @arrow_udf(f"text STRING, tree {_TOKEN_TREE_TYPE}, work BIGINT")
    def apply_edits_udf(rows: pa.Array) -> pa.Array:
        return pa.array(
            (apply_row_edits(**row.as_py()) if row.is_valid else None for row in rows),
            arrow_type,
        )

    udf_input = struct(
        sanitized_text().alias("text"),
        col("token_tree").alias("tree"),
        col("edits").cast(EDITS_TYPE).alias("edits"),
    )
    edited = apply_edits_udf.asNondeterministic()(when(size("edits") > 0, udf_input))
    tree = coalesce("edited.tree", "row.token_tree")
    return unpack_rows(
        pack_rows(docs, edited.alias("edited")),
        text=coalesce("edited.text", "row.text"),
        n_tokens=tree["tokens"][1].cast("bigint"),
        token_tree=tree,
        n_encoded_chars=zeroifnull("edited.work"),
    ).drop("edits")


def _split_into_leaves(
    text: str, leaf_chars: int, encode: Callable
) -> list[tuple[int, int]]:
    """Return ``(chars, tokens)`` per leaf, splitting at the first safe boundary after ``leaf_chars``."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + leaf_chars)
        end = boundary.start() if boundary else len(text)
        leaves.append((end - start, len(encode(text[start:end]))))
        start = end
    return leaves


def _apply_edit(
    text: str, tree: SegmentTree, edit: dict, leaf_chars: int, encode: Callable
) -> tuple[str, int]:
    """Update ``tree`` in place and return the new text and the number of re-encoded characters."""
    start = min(max(edit["start"], 0), len(text))
    end = min(max(edit["end"], start), len(text))
    # Include one character on each side so that the region's outer boundaries remain safe splits.
    first_leaf, region_start = tree.locate(max(start - 1, 0))
    last_leaf, region_end = tree.locate(end)
    region_end += tree.chars[last_leaf]
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[end:region_end]
    )

    # Let leaves grow to twice their target size before rebuilding the tree with more of them.
    chars_per_leaf = -(-len(region) // (last_leaf + 1 - first_leaf))
    leaf_size = (
        chars_per_leaf if leaf_chars < chars_per_leaf <= 2 * leaf_chars else leaf_chars
    )
    tree.replace(first_leaf, last_leaf, _split_into_leaves(region, leaf_size, encode))
    return text[:region_start] + region + text[region_end:], len(region)
