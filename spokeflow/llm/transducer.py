"""State machines for byte-level BPE: encoding bytes to tokens and decoding bytes to text.

A token sequence is the BPE encoding of its bytes if and only if no merge would cross a boundary between adjacent
tokens (Berglund and van der Merwe 2023). This defines a nondeterministic transducer: read a token's bytes, accept it
if it can follow the previous token, and repeat. `Transducer` determinises it by lazy subset construction, building
only the states that the input reaches.
"""

from collections.abc import Mapping
from math import inf
from os.path import commonprefix

MAX_ARCS = 120_000
_BYTES = [bytes([value]) for value in range(256)]


class Merges:
    """BPE merge rules recovered from a rank table. A token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(byte in ranks for byte in _BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ids = {byte: ranks[byte] for byte in _BYTES}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._joined: dict[tuple[int, int], int] = {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            splits = (
                (self.ids.get(token[:pos]), self.ids.get(token[pos:]))
                for pos in range(1, len(token))
            )
            merge_pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and self.stay_apart(*pair)
                ),
                None,
            )
            if merge_pair is None:
                raise ValueError(
                    f"Token {ranks[token]} is not a merge of two earlier tokens"
                )
            self.ids[token] = self._joined[merge_pair] = ranks[token]
            self._halves[ranks[token]] = merge_pair

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a valid BPE encoding.

        Their merges are undone in reverse order. At each step, the two subtokens at the boundary must have no merge
        that precedes the one that consumed either of them. Merges of equal rank apply left to right.
        """
        rank_limit = inf
        while self._joined.get((left, right), inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class Transducer:
    """Single-pass BPE encoder that emits each token as soon as no later byte can change it.

    A state is keyed by the bytes read but not yet emitted, whose length is bounded by the vocabulary rather than the
    input size. It holds every viable parse of those bytes: a sequence of complete tokens and a partial token. The
    last parse has no partial token and is emitted at the end of the input. The transition cache is reset once it
    holds `max_arcs` entries.
    """

    def __init__(self, merges: Merges, max_arcs: int = MAX_ARCS):
        self._merges, self._max_arcs = merges, max_arcs
        self._prefixes = {
            token[:length] for token in merges.ids for length in range(1, len(token))
        }
        self._readings: dict[bytes, tuple[tuple[tuple[int, ...], bytes], ...]] = {
            b"": (((), b""),)
        }
        self._arcs: dict[bytes, tuple[tuple[int, ...], bytes]] = {}

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume `data` and return the finalised tokens and the next state. `state` must be the most recent one."""
        tokens, arcs = [], self._arcs
        for value in data:
            emitted, state = arcs.get(state + _BYTES[value]) or self._add_arc(
                state, _BYTES[value]
            )
            tokens += emitted
        return tokens, state

    def encode(self, data: bytes) -> list[int]:
        """Encode `data` as a complete input and return its token ids."""
        tokens, state = self.feed(b"", data)
        tokens += self._readings[state][-1][0]
        return tokens

    def _add_arc(self, state: bytes, byte: bytes) -> tuple[tuple[int, ...], bytes]:
        if len(self._arcs) >= self._max_arcs:
            self._arcs.clear()
            self._readings = {key: self._readings[key] for key in (b"", state)}
        parses, complete_parse = [], None
        for tokens, partial in self._readings[state]:
            partial += byte
            if partial in self._prefixes:
                parses.append((tokens, partial))
            if (
                complete_parse is None
                and (token := self._merges.ids.get(partial)) is not None
            ):
                if not tokens or self._merges.stay_apart(tokens[-1], token):
                    complete_parse = (*tokens, token)
        parses.append((complete_parse, b""))

        emitted = commonprefix([tokens for tokens, _ in parses])
        next_state = (state + byte)[sum(map(self._merges.lengths.get, emitted)) :]
        if next_state not in self._readings:
            self._readings[next_state] = tuple(
                [(tokens[len(emitted) :], partial) for tokens, partial in parses]
            )
        arc = self._arcs[state + byte] = emitted, next_state
        return arc


class Utf8Decoder:
    """Incremental UTF-8 decoder that handles characters split across token boundaries.

    An incomplete trailing character is buffered. Invalid bytes become U+FFFD regardless of how the stream is chunked.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume `data` and return the characters it completes."""
        data = self._unfinished + data
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        n_buffered = n_missing = 0
        for value in data[-3:]:
            if 0xC2 <= value <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (value >= 0xE0) + (value >= 0xF0)
            elif n_missing > 1 and 0x80 <= value <= 0xBF:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            else:
                n_buffered = n_missing = 0
        self._unfinished = data[len(data) - n_buffered :]
        return data[: len(data) - n_buffered].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes at the end of the stream and reset the decoder."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
