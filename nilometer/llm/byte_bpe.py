"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The merges are compiled into a machine that reads a word byte by byte. Each prefix of a word
has one encoding, and its last token is one that may follow the token before it (joined, the
two are not merged differently). A state therefore holds the places from which a longer token
could still grow, each with the token before it. Once only the newest place is left, the
tokens up to it are final and leave the machine. States and transitions are made when first
needed and shared by all texts of a task. The words of a batch go through the machine side by
side, one byte of each at a time.
"""

from __future__ import annotations

import base64
import codecs
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from nilometer.llm.tables import small_batches

#: Kinds of characters. Words are runs of one kind, with a space before if there is one.
OTHER, LETTER, DIGIT, SPACE = range(4)
KINDS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", SPACE: r"\p{White_Space}+"}
#: These ends are words of their own after an apostrophe.
CONTRACTED = ("s", "t", "m", "d", "re", "ve", "ll")
#: No word spans a space before another sign, so long texts can be cut there.
CUT = re.compile(r"(?= \S)")
#: Characters that are encoded at once, about.
TOGETHER = 1 << 18
#: Transitions after which the machine is made anew, and slots for them, a power of two.
TRANSITIONS, SLOT_BITS = 500_000, 20
SLOTS = 1 << SLOT_BITS
#: Spreads transitions over the slots: the upper bits of the product count.
SPREAD = 0x9E3779B97F4A7C15
#: Bytes between the points at which a word's final tokens may leave the machine.
LOOKAHEAD = 64


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file (base64, space, rank)."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


#: Stands before the token that a whole word is, in the key of a state.
WHOLE = -2


class Encoder:
    """Encodes texts with the given ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.follows: dict[tuple[int, int], bool] = {}
        # For each token, the parts that were its first and its last while it was merged; made
        # when first needed.
        self.parts: dict[int, tuple[list, list] | None] = {}
        # The prefix tree of the tokens, from node 0: children by byte, token that ends here.
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self.kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        everything = "".join(map(chr, range(sys.maxunicode + 1)))
        for kind, pattern in KINDS.items():
            for run in regex.finditer(pattern, everything):
                self.kinds[run.start():run.end()] = kind
        self._forget()

    def _forget(self) -> None:
        # A state is a number. Its key holds its places as pairs, one after the other, of the last
        # token before the place and the node reached since. The newest place comes last.
        self.keys: list[tuple[int, ...]] = []
        self.numbers: dict[tuple[int, ...], int] = {}
        # The last token so far, and the token that all bytes so far are together, or -1.
        self.ends, self.wholes = np.zeros(SLOTS, np.int32), np.full(SLOTS, -1, np.int32)
        self._number((-1, 0))
        # Transitions, in an open hash table: state and byte, state that follows.
        self.moves, self.following = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int32)
        self.transitions = 0

    def _number(self, key: tuple[int, ...]) -> int:
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.keys)
            self.keys.append(key)
            self.ends[number] = key[-2]
            self.wholes[number] = key[1] if key[0] == WHOLE else -1
        return number

    def _merges(self, rank: int) -> tuple[list, list] | None:
        """How a token's bytes are merged, lowest rank first, if that makes the whole token.

        Gives each part that was the first, and each that was the last one, with the rank
        of the merge that ended it.
        """
        if rank not in self.parts:
            token, never = self.tokens[rank], len(self.ranks) + 1
            parts, firsts, lasts = [token[i:i + 1] for i in range(len(token))], [], []
            while len(parts) > 1:
                least, i = min((self.ranks.get(a + b, never), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if least == never:
                    break
                if i == 0:
                    firsts.append((parts[0], least))
                if i == len(parts) - 2:
                    lasts.append((parts[-1], least))
                parts[i:i + 2] = [self.tokens[least]]
            whole = [(token, never)]
            self.parts[rank] = (firsts + whole, lasts + whole) if len(parts) == 1 else None
        return self.parts[rank]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging makes the right token, and leaves it and its neighbour as they are.

        It doesn't if, at some time, the parts that meet between them would merge before
        either is merged into its own token. Of equal ranks, the leftmost merges first.
        """
        made = self._merges(right)
        if made is None or left < 0:
            return made is not None
        a, b, never = iter(self._merges(left)[1]), iter(made[0]), len(self.ranks) + 1
        (x, x_ends), (y, y_ends) = next(a), next(b)
        while True:
            across = self.ranks.get(x + y, never)
            if across < x_ends and across <= y_ends and across < never:
                return False
            if x_ends == y_ends == never:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(a)
            else:
                y, y_ends = next(b)

    def _step(self, state: int, byte: int) -> int:
        """The state that follows a state on a byte."""
        places, end, old = [], -1, self.keys[state]
        for last, node in zip(old[::2], old[1::2]):
            if last == WHOLE:
                continue
            node = self.children[node].get(byte)
            if node is None:
                continue
            if self.children[node]:
                places += last, node
            token = self.token_at[node]
            if last < 0 <= token:  # a word that is a token needs no merging
                places[:0] = WHOLE, token
            if end < 0 <= token:
                known = self.follows.get((last, token))
                if known is None:
                    known = self.follows[last, token] = self._may_follow(last, token)
                if known:
                    end = token
        return self._number((*places, end, 0))

    def _next(self, state: int, byte: int) -> int:
        """Takes one step, by a known transition or a new one."""
        move = state << 8 | byte
        slot = (move * SPREAD & (1 << 64) - 1) >> 64 - SLOT_BITS
        while (known := self.moves.item(slot)) != move:
            if known < 0:
                self.following[slot], self.moves[slot] = self._step(state, byte), move
                self.transitions += 1
                break
            slot = (slot + 1) % SLOTS
        return self.following.item(slot)

    def _next_all(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The same for many states and bytes."""
        moves = states.astype(np.int64) << 8 | data
        slots = (moves.view(np.uint64) * np.uint64(SPREAD) >> np.uint64(64 - SLOT_BITS)).view(
            np.int64)
        known = self.moves[slots]
        while len(taken := np.flatnonzero((known != moves) & (known >= 0))):
            slots[taken] = (slots[taken] + 1) % SLOTS
            known[taken] = self.moves[slots[taken]]
        result = self.following[slots]
        if len(missed := np.flatnonzero(known < 0)):
            new, places = np.unique(moves[missed], return_inverse=True)
            result[missed] = np.array([self._next(m >> 8, m & 255) for m in new.tolist()])[places]
        return result

    def _long_word(self, data: bytes) -> list[int]:
        """The tokens of one word: whenever a single place is open, all before it is final."""
        if data in self.ranks:
            return [self.ranks[data]]
        state, ends, out = 0, [], []
        for start in range(0, len(data), LOOKAHEAD):
            for byte in data[start:start + LOOKAHEAD]:
                state = self._next(state, byte)
                ends.append(self.keys[state][-2])
            if len(self.keys[state]) == 2 or start + LOOKAHEAD >= len(data):
                # Back from the last byte: each token says where the one before it ends.
                tokens, at = [], len(ends)
                while at > 0:
                    tokens.append(ends[at - 1])
                    at -= int(self.sizes[tokens[-1]])
                out += reversed(tokens)
                ends = []
            if self.transitions > TRANSITIONS:
                key = self.keys[state]
                self._forget()
                state = self._number(key)
        return out

    def _word_starts(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """The places where words start in the characters of several texts."""
        kinds = self.kinds[codes]
        new_text = np.zeros(len(codes) + 3, bool)
        new_text[text_starts] = new_text[-3:] = True
        starts = new_text.copy()
        starts[1:-3] |= kinds[1:] != kinds[:-1]
        # The last white space before another sign is apart; a space belongs to what follows.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~new_text[1:-3])
        starts[last] = True
        starts[last[codes[last] == ord(" ")] + 1] = False
        quotes = np.flatnonzero((codes == ord("'")) & starts[:-3])
        for end in CONTRACTED:
            found = quotes
            for i, letter in enumerate(end, 1):
                found = found[~new_text[found + i]]
                found = found[codes[found + i] == ord(letter)]
            starts[found + 1] = False
            starts[found + len(end) + 1] = True
        return np.flatnonzero(starts[:-3])

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; none of them is empty."""
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        at = np.cumsum([0, *map(len, texts)])
        bytes_before = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=bytes_before[1:])
        starts = bytes_before[self._word_starts(codes, at[:-1])]
        lengths = np.diff(starts, append=len(data))
        # The token that ends at each byte, if the word ended there; then only the final ones.
        ends, tokens = np.empty(len(data), np.int32), np.full(len(data), -1, np.int32)
        for i in np.flatnonzero(lengths > LOOKAHEAD).tolist():
            ids = np.array(self._long_word(data[starts[i]:starts[i] + lengths[i]].tobytes()))
            tokens[starts[i] + np.cumsum(self.sizes[ids]) - 1] = ids
        short = lengths <= LOOKAHEAD
        starts, lengths = starts[short], lengths[short]
        order = np.argsort(LOOKAHEAD - lengths.astype(np.uint8), kind="stable")
        starts, lengths = starts[order], lengths[order]
        states = np.zeros(len(starts), np.int32)
        for i in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -i))  # words with a byte here
            states[:n] = self._next_all(states[:n], data[starts[:n] + i])
            ends[starts[:n] + i] = self.ends[states[:n]]
        open_ = starts + lengths - 1
        wholes = self.wholes[states]
        ends[open_[wholes >= 0]] = wholes[wholes >= 0]
        # Back from the last byte: each token says where the one before it ends.
        while len(open_):
            tokens[open_] = found = ends[open_]
            before = open_ - self.sizes[found]
            more = before >= starts
            open_, starts = before[more], starts[more]
        final = np.flatnonzero(tokens >= 0)
        return np.split(tokens[final], np.searchsorted(final, bytes_before[at[1:-1]]))

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        parts, owners, size, found = [], [], 0, []

        def encode() -> None:
            if self.transitions > TRANSITIONS:
                self._forget()
            for owner, ids in zip(owners, self._encode_some(parts) if parts else ()):
                found[owner].append(ids)
            parts.clear()
            owners.clear()

        for text in texts:
            found.append([np.empty(0, np.int32)])
            start = 0
            while start < len(text):
                cut = CUT.search(text, start + TOGETHER)
                end = cut.start() if cut else len(text)
                parts.append(text[start:end])
                owners.append(len(found) - 1)
                size += end - start
                start = end
                if size >= TOGETHER:
                    encode()
                    size = 0
        encode()
        return [np.concatenate(ids) for ids in found]

    def decode(self, ids: Iterable[int], block: int = 1 << 16) -> str:
        """The text of token ids; bytes that aren't UTF-8 become the replacement character.

        A block of tokens may end inside a character: the decoder keeps the bytes that it
        has seen of it until the next block.
        """
        decoder, ids, out = codecs.getincrementaldecoder("utf-8")("replace"), list(ids), []
        for i in range(0, len(ids), block):
            out.append(decoder.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + block]))))
        return "".join(out) + decoder.decode(b"", True)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at a path of the driver, sent to all tasks (a vocabulary: a megabyte or so)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_table(documents: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds ``ids`` and ``decoded`` (the text decoded from them) to each document.

    One row for each input row. NULL counts as the empty text, which has no tokens. Columns
    of the input that are called ids or decoded are replaced.
    """
    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Made for each task, so that an idle worker keeps nothing of it.
        encoder = Encoder(read_ranks(ranks.value))
        for texts in batches:
            ids = encoder.encode_all([text or "" for text in texts])
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": [encoder.decode(x.tolist()) for x in ids]})

    found = small_batches(documents).drop("ids", "decoded").withColumn("_found", run("text"))
    return found.select("*", "_found.ids", "_found.decoded").drop("_found")
