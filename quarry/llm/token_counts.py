"""Token counts that follow edits without encoding the whole text again.

A text is cut into pieces before words, where the tokenizer cuts as well, so the
pieces' counts add up to that of the text. They are the leaves of a tree of sums.
An edit joins the pieces it touches, and their neighbours where the edge between
them may no longer be a cut, encodes only those, and mends the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from quarry.llm.tables import texts_of

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least length of a piece in characters.
PIECE = 160
#: A space between a sign and a letter always starts a token.
CUT = re.compile(r"(?<=\S) (?=[a-zA-Z])")


def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class CountedText:
    """A text with its token count."""

    def __init__(self, text: str, tokens: tiktoken.Encoding) -> None:
        self.encode = tokens.encode_ordinary
        self.encoded = 0
        edges = [0]
        while cut := CUT.search(text, edges[-1] + PIECE):
            edges.append(cut.start())
        self.pieces = [text[a:b] for a, b in zip(edges, [*edges[1:], len(text)])]
        self.width = 1 << (len(self.pieces) - 1).bit_length()
        empty = [0] * (self.width - len(self.pieces))
        self.tokens = [0] * self.width + [self._count(piece) for piece in self.pieces] + empty
        self.lengths = [0] * self.width + [len(piece) for piece in self.pieces] + empty
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _count(self, piece: str) -> int:
        self.encoded += len(piece)
        return len(self.encode(piece))

    def _sum(self, node: int) -> None:
        for sums in (self.tokens, self.lengths):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def count(self) -> int:
        """Tokens of the text."""
        return self.tokens[1]

    @property
    def text(self) -> str:
        """The text as edited so far."""
        return "".join(self.pieces)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The piece that holds a place in the text, and the place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.lengths[node] and self.lengths[node + 1]:
                place -= self.lengths[node]
                node += 1
        return node - self.width, place

    def replace(self, start: int, size: int, new: str) -> None:
        """Put ``new`` in place of ``size`` characters from ``start``; places past the end mean the end."""
        start = min(start, self.lengths[1])
        first, within = self._leaf(start)
        last, _ = self._leaf(max(start, min(start + size, self.lengths[1]) - 1))
        joined = "".join(self.pieces[first : last + 1])
        joined = joined[:within] + new + joined[within + size :]
        # The edges hold if a space and a letter still follow a sign there.
        while first and not (self.pieces[first - 1] and CUT.match(self.pieces[first - 1][-1] + joined[:2], 1)):
            first -= 1
            joined = self.pieces[first] + joined
        while last + 1 < len(self.pieces) and not (joined and CUT.match(joined[-1] + self.pieces[last + 1][:2], 1)):
            last += 1
            joined += self.pieces[last]
        for leaf in range(first, last + 1):
            piece = joined if leaf == first else ""
            self.pieces[leaf] = piece
            self.lengths[self.width + leaf] = len(piece)
            self.tokens[self.width + leaf] = self._count(piece)
        nodes = {(self.width + leaf) // 2 for leaf in range(first, last + 1)}
        while nodes and 0 not in nodes:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes}


def count_edited(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token counts of texts before and after their edits.

    Takes ``doc_id``, ``text`` and ``edits``, a list of ``start``, ``size`` and ``new`` that apply
    one after another. Returns ``doc_id``, ``n_tokens``, ``edited_tokens``, ``edited_chars``
    and ``encoded_again``, the characters encoded for the edits. A null text counts as
    empty, null edits as none. ``ranks`` is the path of a rank file, by default that of
    the folder in ``TOKENIZER_DIR``.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(path)
        for batch in batches:
            rows = []
            for text, edits in zip(texts_of(batch), batch.column("edits").to_pylist()):
                counted = CountedText(text, tokens)
                before, encoded = counted.count, counted.encoded
                for edit in edits or ():
                    counted.replace(edit["start"], edit["size"], edit["new"])
                rows.append((before, counted.count, counted.lengths[1], counted.encoded - encoded))
            if rows:
                names = ["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_again"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_tokens long, edited_tokens long, edited_chars long, encoded_again long"
    return docs.select("doc_id", "text", "edits").mapInArrow(run, fields)
