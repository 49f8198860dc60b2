"""SentencePiece BPE encoding and decoding by vectorised merge rounds over many words at once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.common import with_results
from scorekeep.session import ship_package

SPACE = "▁"  # stands for a space in pieces
NONE = np.iinfo(np.int64).max
UNKNOWN = 1 << 20  # symbols from here on are characters without a piece


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given slices, one slice after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceCodec:
    """A BPE vocabulary with byte fallback, as arrays that merge and decode whole batches.

    ``pieces`` and ``scores`` list the vocabulary by id; the control pieces
    and the 256 byte pieces carry no text of their own to merge.
    """

    def __init__(self, pieces: list[str], scores: list[float], controls: set[int], first_byte: int, bos: int, eos: int):
        self.bos, self.eos, self.first_byte = bos, eos, first_byte
        plain = {p: i for i, p in enumerate(pieces) if i not in controls and not first_byte <= i < first_byte + 256}
        order = {s: r for r, s in enumerate(sorted({-scores[i] for i in plain.values()}))}
        self.rank = np.zeros(len(pieces), np.int64)
        self.of_char = np.arange(0x110000, dtype=np.int64) + UNKNOWN
        merges: dict[tuple[int, int], int] = {}
        for piece, i in plain.items():
            self.rank[i] = order[-scores[i]]
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        symbol = lambda s: plain.get(s, ord(s) + UNKNOWN if len(s) == 1 else None)
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left, right] = i
        keys = np.array([(a << 21) | b for a, b in merges], np.int64)
        by_key = np.argsort(keys)
        self.keys, self.merged = keys[by_key], np.array(list(merges.values()), np.int64)[by_key]
        # Equal pairs of a word may merge together unless the result can at once take part in a better merge.
        self.alone = np.zeros(len(pieces), bool)
        for (left, right), i in merges.items():
            for part in (left, right):
                if part < UNKNOWN and self.rank[part] >= self.rank[i]:
                    self.alone[part] = True
        texts = [b"" if i in controls else bytes([i - first_byte]) if first_byte <= i < first_byte + 256
                 else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.text_size = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(self.text_size) - self.text_size
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.begins_blank = np.array([p.startswith(SPACE) for p in pieces])
        self.forget()

    def forget(self) -> None:
        """Empty the store of words encoded so far."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What pairs of symbols merge to and at which rank; NONE where they don't."""
        key = (left << 21) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        to = self.merged[at]
        return to, np.where(self.keys[at] == key, self.rank[to], NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has.

        Every round finds each word's best pair (segmented minimum), merges
        it wherever it stands, leftmost first, and closes the gaps. Words
        without a pair left are set aside.
        """
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        to, rank = np.zeros(len(symbols), np.int64), np.full(len(symbols), NONE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        to[inside], rank[inside] = self.look_up(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(symbols)])
            best = np.minimum.reduceat(rank, first)
            going = np.repeat(best < NONE, sizes)
            if not going.all():
                done.append((word[~going], symbols[~going]))
                symbols, word, to, rank = symbols[going], word[going], to[going], rank[going]
                sizes, best = sizes[best < NONE], best[best < NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            new_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
            run = np.r_[True, (at[1:] != at[:-1] + 1) | (to[at[1:]] != to[at[:-1]])] | new_word
            offset = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            same = to[at] == np.repeat(to[at[new_word]], np.diff(np.r_[np.flatnonzero(new_word), len(at)]))
            at = at[np.where(self.alone[to[at]] | ~same, new_word, (offset % 2 == 0))]
            symbols[at] = to[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            moved = (np.cumsum(left) - 1)[at]
            symbols, word, to, rank = symbols[left], word[left], to[left], rank[left]
            near = np.zeros(len(symbols) + 1, bool)
            near[moved] = near[moved - 1] = True
            touched = np.flatnonzero(near[:-1])
            rank[touched] = NONE
            touched = touched[touched < len(symbols) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            to[touched], rank[touched] = self.look_up(symbols[touched], symbols[touched + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        strange = symbols >= UNKNOWN
        if strange.any():
            chars = symbols[strange] - UNKNOWN
            width = np.ones(len(symbols), np.int64)
            width[strange] = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
            begin = (np.cumsum(width) - width)[strange]
            word, symbols = np.repeat(word, width), np.repeat(symbols, width)
            for char in np.unique(chars):
                for k, byte in enumerate(chr(char).encode()):
                    symbols[begin[chars == char] + k] = self.first_byte + byte
        return symbols.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str], keep: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row with begin and end ids, and how many each text has.

        No piece has a space after another character, so merges never leave a
        word with the spaces before it, and each distinct word is merged once.
        """
        split = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = [w for part in split for w in part]
        if len(self.known) > keep:
            self.forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(at < 0)):
            unseen = [words[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unseen))
            ids, sizes = self.merge(new)
            self.known.update(zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
            self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]
            at[missing] = np.fromiter(map(self.known.__getitem__, unseen), np.int64, len(unseen))
        ids = self.ids[ragged(self.starts[at], self.sizes[at])]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ends = np.r_[0, np.cumsum(self.sizes[at])][np.cumsum(counts)]
        sizes = np.diff(np.r_[0, ends])
        out = np.empty(len(ids) + 2 * len(texts), np.int32)
        begin = ends - sizes + 2 * np.arange(len(texts))
        inner = np.ones(len(out), bool)
        inner[begin] = inner[begin + sizes + 1] = False
        out[begin], out[begin + sizes + 1], out[inner] = self.bos, self.eos, ids
        return out, sizes + 2

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of ids in a row; control ids have no text and the space put before a text goes."""
        size = self.text_size[ids]
        flat = self.text[ragged(self.text_start[ids], size)].tobytes()
        ends = np.r_[0, np.cumsum(size)][np.cumsum(sizes)]
        spoken = np.flatnonzero(size > 0)
        first = np.searchsorted(spoken, np.cumsum(sizes) - sizes)
        blank = np.zeros(len(sizes), bool)
        has = ends > np.r_[0, ends[:-1]]
        blank[has] = self.begins_blank[ids[spoken[first[has]]]]
        return [flat[a + b : e].decode("utf-8", "replace") for a, b, e in zip(np.r_[0, ends[:-1]].tolist(), blank.tolist(), ends.tolist(), strict=True)]


def load_vocabulary(path: str) -> dict:
    """What :class:`PieceCodec` needs of a SentencePiece BPE model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    everything = range(model.get_piece_size())
    return {"pieces": [model.id_to_piece(i) for i in everything], "scores": [model.get_score(i) for i in everything],
            "controls": {i for i in everything if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)},
            "first_byte": next(i for i in everything if model.is_byte(i)), "bos": model.bos_id(), "eos": model.eos_id()}


def encode_documents(docs: DataFrame, model_file: str | None = None, text_col: str = "text", chars_at_once: int = 2_000_000) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Adds n_tokens (begin and end ids included), ids (little-endian unsigned
    32-bit integers in a binary column) and decoded to the input's columns and
    replaces columns of these names. A null text counts as empty. The
    vocabulary is read on the driver from ``model_file``, by default
    piece_bpe_32k.model in the folder TOKENIZER_DIR, and sent with the tasks.
    Tasks hold ``chars_at_once`` characters at a time, or one text if longer.
    """
    vocabulary = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_tokens long, ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(**vocabulary)
        for batch in batches:
            texts, parts = batch.fillna("").tolist(), []
            group = np.cumsum([len(t) for t in texts]) // chars_at_once if texts else np.empty(0)
            for _, rows in pd.Series(range(len(texts))).groupby(group):
                ids, sizes = codec.encode([texts[i] for i in rows])
                ends = 4 * np.cumsum(sizes)
                flat = ids.astype("<u4").tobytes()
                parts.append(pd.DataFrame({"n_tokens": sizes, "ids": [flat[e - 4 * s : e] for e, s in zip(ends.tolist(), sizes.tolist(), strict=True)],
                                           "decoded": codec.decode(ids, sizes)}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_tokens": [], "ids": [], "decoded": []})

    rows = docs.select(F.struct("*").alias("_row"), run(F.col(text_col)).alias("_piece"))
    return with_results("_row", rows, {name: F.col(f"_piece.{name}") for name in ("n_tokens", "ids", "decoded")})
