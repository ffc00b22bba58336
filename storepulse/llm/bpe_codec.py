"""Byte-pair encoding and decoding of whole texts by speculation and verification.

A text's tokens come from greedy longest matches, which are cheap to find for many words at once.
A token sequence is what byte-pair merging would give exactly if every two neighbours stay apart
under merging, so all neighbours are tested in one vectorised pass, and only the words that fail
are merged step by step. Each worker remembers the words that it has met.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space after which no further white space follows always begins a word.
WORD_START = re.compile(r" (?=\S)")
RUN_OF_SPACES = re.compile(r" \s")
NEVER = np.int64(1) << 40
MAX_REMEMBERED = 300_000
LONG_WORD = 128
BYTES_AT_ONCE = 2_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merge order and longest-match automaton of a ``tokenizers`` BPE file."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.special_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")"
        )
        self.token_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
        for text, i in ids.items():
            if text not in special:
                self.token_bytes[i] = bytes(alphabet[c] for c in text)
        for text, i in special.items():
            self.token_bytes[i] = text.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = ids[char]
        self._read_merges(spec["model"]["merges"], ids)
        self._build_automaton([i for text, i in ids.items() if text not in special])
        self._after_space: dict[str, bytes] = {}
        self._at_start = dict(self.special)

    def _read_merges(self, merges: list, ids: dict[str, int]) -> None:
        size = len(self.token_bytes)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(left * size + right)
        self.pair_keys = (left * size + right)[order]
        self.pair_ranks, self.pair_tokens = order.astype(np.int64), merged[order]
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[merged] = np.arange(len(pairs))
        self.left[merged], self.right[merged] = left, right

    def _build_automaton(self, tokens: Iterable[int]) -> None:
        """Tree of the tokens' bytes: ``edges`` holds node * 256 + byte in order, ``targets`` the
        child that each leads to, ``ends`` the token that ends in a node or -1."""
        children: dict[int, int] = {}
        ends = {}
        for i in tokens:
            node = 0
            for byte in self.token_bytes[i]:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            ends[node] = i
        self.edges = np.array(sorted(children), np.int64)
        self.targets = np.array([children[e] for e in self.edges.tolist()], np.int64)
        self.ends = np.full(len(children) + 1, -1, np.int64)
        self.ends[list(ends)] = list(ends.values())

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if there is none) and token of merging each ``left`` with its right."""
        keys = left * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], NEVER), self.pair_tokens[at]

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy tokens of all words in order, and the word that each belongs to."""
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        at = ends - sizes
        owners, tokens = [], []
        left = np.flatnonzero(at < ends)
        while left.size:
            found, length = np.zeros(left.size, np.int64), np.zeros(left.size, np.int64)
            walking, node, depth = np.arange(left.size), np.zeros(left.size, np.int64), 0
            while walking.size:
                edge = node * 256 + data[at[left[walking]] + depth]
                depth += 1
                near = np.minimum(np.searchsorted(self.edges, edge), self.edges.size - 1)
                ok = self.edges[near] == edge
                walking, node = walking[ok], self.targets[near[ok]]
                token = self.ends[node]
                ends_here = token >= 0
                found[walking[ends_here]], length[walking[ends_here]] = token[ends_here], depth
                more = at[left[walking]] + depth < ends[left[walking]]
                walking, node = walking[more], node[more]
            owners.append(left)
            tokens.append(found)
            at[left] += length
            left = left[at[left] < ends[left]]
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        return (np.concatenate(tokens) if tokens else owner)[order], owner[order]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of each pair of tokens gives that pair again.

        Merges are undone from the latest back. At each point the two tokens that touch the
        border must have no merge of their own that comes before the one just undone; of equal
        merges, the leftmost comes first.
        """
        apart = np.ones(left.size, bool)
        index, a, b = np.arange(left.size), left, right
        limit = np.full(left.size, NEVER)
        while index.size:
            crossing, _ = self._merge_of(a, b)
            bad = crossing < limit
            apart[index[bad]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~bad & (np.maximum(rank_a, rank_b) >= 0)
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            index = index[go]
        return apart

    def merge_exactly(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word by merging: per pass, the first merge of lowest rank in every word."""
        sizes = np.array([len(w) for w in words], np.int64)
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        out: list[bytes] = [b""] * len(words)

        def ranks(at: np.ndarray) -> np.ndarray:
            following = np.minimum(at + 1, token.size - 1)
            rank, _ = self._merge_of(token[at], token[following])
            return np.where((following > at) & (owner[at] == owner[following]), rank, NEVER)

        rank = ranks(np.arange(token.size))
        while token.size:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            spans = np.diff(np.r_[starts, token.size])
            for k in np.flatnonzero(lowest == NEVER):
                ids = token[starts[k] : starts[k] + spans[k]]
                out[owner[starts[k]]] = ids.astype("<u4").tobytes()
            hits = np.flatnonzero((rank == np.repeat(lowest, spans)) & (rank != NEVER))
            first = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]] if hits.size else hits
            keep = np.repeat(lowest != NEVER, spans)
            _, token[first] = self._merge_of(token[first], token[np.minimum(first + 1, token.size - 1)])
            keep[first + 1] = False
            moved = np.cumsum(keep) - 1
            token, owner, rank = token[keep], owner[keep], rank[keep]
            changed = moved[first]
            changed = np.r_[changed, changed[changed > 0] - 1]
            if changed.size:
                rank[changed] = ranks(changed)
        return out

    @cached_property
    def library(self):
        """The tokenizers library's own encoder, for words of unusual length or script."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids, as little-endian 32-bit integers, of words that the splitting pattern gave. The
        library merges very long words, as each of their tokens would take a pass of its own."""
        raw = [w.encode() for w in words]
        long = [k for k, w in enumerate(raw) if len(w) > LONG_WORD]
        token, owner = self.longest_matches([w if len(w) <= LONG_WORD else b"" for w in raw])
        inside = owner[1:] == owner[:-1]
        wrong = np.zeros(len(words), bool)
        pairs = np.flatnonzero(inside)
        wrong[owner[pairs[~self.stay_apart(token[pairs], token[pairs + 1])]]] = True
        data = token.astype("<u4").tobytes()
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        out = [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        failed = np.flatnonzero(wrong).tolist()
        for k, ids in zip(failed, self.merge_exactly([raw[k] for k in failed]), strict=True):
            out[k] = ids
        for k in long:
            ids = self.library.encode(words[k], add_special_tokens=False).ids
            out[k] = np.array(ids, "<u4").tobytes()
        return out

    def _split(self, piece: str) -> list[str]:
        """Words of a piece. Beyond Latin letters the library splits, as its Unicode tables may
        be of another version than those of the pattern here."""
        if piece.isascii() or max(piece) < "ɐ":
            return [piece] if piece[1:].isalpha() and piece[0] == " " else WORDS.findall(piece)
        spans = self.library.pre_tokenizer.pre_tokenize_str(piece)
        return [piece[a:b] for _, (a, b) in spans]

    def _learn(self, after_space: set[str], at_start: set[str]) -> None:
        pieces = [" " + p for p in after_space] + list(at_start)
        split = [self._split(p) for p in pieces]
        distinct = list({w for ws in split for w in ws})
        known = dict(zip(distinct, self.encode_words(distinct), strict=True))
        ids = [known[ws[0]] if len(ws) == 1 else b"".join(known[w] for w in ws) for ws in split]
        self._after_space.update(zip(after_space, ids))
        self._at_start.update(zip(at_start, ids[len(after_space) :]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self._after_space) + len(self._at_start) > MAX_REMEMBERED:
            self._after_space.clear()
            self._at_start = dict(self.special)
        parts: list[list[str]] = []
        owners = []
        for k, text in enumerate(texts):
            plain = "<" not in text or not self.special_split.search(text)
            for part in [text] if plain else self.special_split.split(text):
                if part in self.special:
                    parts.append([part])
                elif RUN_OF_SPACES.search(part):
                    parts.append(WORD_START.split(part))
                else:
                    parts.append(part.split(" "))
                owners.append(k)
        rest = set().union(*(p[1:] for p in parts)) - self._after_space.keys()
        starts = {p[0] for p in parts} - self._at_start.keys()
        if rest or starts:
            self._learn(rest, starts)
        look = self._after_space.__getitem__
        out = [b""] * len(texts)
        for k, (head, *tail) in zip(owners, parts, strict=True):
            out[k] += self._at_start[head] + b"".join(map(look, tail))
        return out

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """One vocabulary a worker, kept with its remembered words from task to task."""
    return Vocabulary(definition)


def in_portions(batch: pa.RecordBatch, text: int = 1) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices of bounded text length or of one long text, so that a
    worker's memory does not depend on how many texts Spark sends at once."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def encode(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every row's whole text.

    ``definition`` is the content of a byte-level BPE file of the tokenizers library. Special
    tokens' strings in a text become their ids. NULL and empty texts have no ids; repeated rows
    stay repeated; an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        for part in chain.from_iterable(map(in_portions, batches)):
            ids = vocab.encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """``encode``'s rows with the column ``text`` that their ``ids`` stand for; NULL stays NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(definition)
        for part in chain.from_iterable(map(in_portions, batches)):
            texts = [None if x is None else vocab.decode(x) for x in part.column(1).to_pylist()]
            yield pa.record_batch(
                [part.column(0), part.column(1), pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"],
            )

    rows = tokens.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, text string")
