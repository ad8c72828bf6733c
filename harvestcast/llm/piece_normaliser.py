"""SentencePiece text normalisation that tracks the source offset of every output character."""

import re
from collections import defaultdict

import numpy as np

SPACE, SPACE_SYMBOL = 0x20, "▁".encode()
# Field numbers and enum values from the SentencePiece model protobuf.
MODEL_PIECES, MODEL_TRAINER, MODEL_NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
TRAINER_WHITESPACE_AS_SUFFIX_FIELD = 24
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4
# A normaliser spec with an empty character map and both flags off. Append it to a model to override those settings.
IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def read_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, bytes otherwise."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte = message[pos]
            value, shift, pos = value | (byte & 0x7F) << shift, shift + 7, pos + 1
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields


def _is_utf8_start_byte(text: np.ndarray) -> np.ndarray:
    return text & 0xC0 != 0x80


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over bytes whose leaves point to replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._offsets = units >> 10 << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match's byte length (0 if none), replacement offset and replacement size per start.

        The trie traversal is vectorised over all start offsets and advances one byte per iteration.
        """
        match_lengths = np.zeros(len(starts), np.int64)
        output_starts = np.zeros(len(starts), np.int64)
        if not len(self._labels):
            return match_lengths, output_starts, output_starts.copy()
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offsets[0])
        depth = 0
        # No rule contains the byte 0xFF, so it acts as a sentinel that stops traversal at the end of the text.
        padded = np.append(text, np.uint8(0xFF))
        while len(active):
            byte = padded[starts[active] + depth]
            child = node ^ byte
            has_child = self._labels[child] == byte
            active = active[has_child]
            child = child[has_child]
            depth = depth + 1
            node = child ^ self._offsets[child]
            is_match = self._ends_rule[child]
            match_lengths[active[is_match]], output_starts[active[is_match]] = (
                depth,
                self._values[node[is_match]],
            )
        return (
            match_lengths,
            output_starts,
            self._terminators[np.searchsorted(self._terminators, output_starts)]
            - output_starts,
        )


class SentencePieceNormaliser:
    """Applies a model's character map and whitespace rules. Escaping spaces is left to the segmenter."""

    def __init__(self, model: bytes) -> None:
        fields = read_fields(model)
        normaliser_spec, trainer_spec = (
            read_fields(b"".join(fields[number]))
            for number in (MODEL_NORMALISER, MODEL_TRAINER)
        )
        self._map = CharacterMap([b"", *normaliser_spec[CHARACTER_MAP]][-1])
        self._adds_space = [True, *normaliser_spec[ADD_DUMMY_PREFIX]][-1]
        self._trims = [True, *normaliser_spec[REMOVE_EXTRA_SPACES]][-1]
        self._space_last = [False, *trainer_spec[TRAINER_WHITESPACE_AS_SUFFIX_FIELD]][
            -1
        ]
        pieces = map(read_fields, fields[MODEL_PIECES])
        symbols = sorted(
            (p[PIECE_TEXT][0] for p in pieces if p[PIECE_TYPE] == [USER_DEFINED]),
            key=len,
            reverse=True,
        )
        self._symbols = (
            re.compile(b"(?=(%b))" % b"|".join(map(re.escape, symbols)))
            if symbols
            else None
        )

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each character's source byte offset, followed by the end offset."""
        if self._symbols or len(self._map.replacements):
            text, offsets = self._rewrite(source)
        else:
            text = np.frombuffer(source, np.uint8)
            offsets = np.arange(len(source))
        start, end = 0, len(source)
        if self._trims:
            text, offsets, start, end = self._trim(text, offsets, source)
        normalised = text.tobytes()
        offsets = offsets[_is_utf8_start_byte(text)]
        if not self._adds_space or not source or (self._trims and not normalised):
            return normalised, np.append(offsets, end)
        if self._space_last:
            return normalised + b" ", np.append(offsets, [end, end])
        return b" " + normalised, np.concatenate([[start], offsets, [end]])

    def _steps(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source offset, output offset and output size of each longest-prefix match step.

        Output offsets index into the source concatenated with the character map's replacements.
        """
        text = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero(_is_utf8_start_byte(text))
        char_widths = np.diff(starts, append=len(text))
        match_lengths, output_starts, sizes = self._map.longest_matches(text, starts)
        output_starts = np.where(match_lengths > 0, output_starts + len(text), starts)
        sizes = np.where(match_lengths > 0, sizes, char_widths)
        for symbol in self._symbols.finditer(source) if self._symbols else ():
            step = np.searchsorted(starts, symbol.start())
            match_lengths[step], output_starts[step], sizes[step] = (
                len(symbol[1]),
                symbol.start(),
                len(symbol[1]),
            )
        is_step_start = np.ones(len(starts), bool)
        for step in np.flatnonzero(match_lengths > char_widths):
            if is_step_start[step]:
                is_step_start[
                    step
                    + 1 : np.searchsorted(starts, starts[step] + match_lengths[step])
                ] = False
        return starts[is_step_start], output_starts[is_step_start], sizes[is_step_start]

    def _rewrite(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        starts, output_starts, sizes = self._steps(source)
        indices = np.repeat(
            output_starts - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        return np.append(np.frombuffer(source, np.uint8), self._map.replacements)[
            indices
        ], np.repeat(starts, sizes)

    def _trim(
        self, text: np.ndarray, offsets: np.ndarray, source: bytes
    ) -> tuple[np.ndarray, np.ndarray, int, int]:
        """Remove leading, trailing and repeated spaces. Return the text, its offsets and its source byte range."""
        is_space = text == SPACE
        if is_space.all():
            return text[:0], offsets[:0], 0, 0
        first_non_space = int(is_space.argmin())
        starts, _, sizes = self._steps(source[: offsets[first_non_space]])
        source_start = int(starts[sizes != 1].min(initial=offsets[first_non_space]))
        keep_mask = ~(is_space & np.append(True, is_space[:-1]))
        text = text[keep_mask]
        offsets = np.append(offsets[keep_mask], len(source))
        text_bytes, length = text.tobytes(), len(text)
        while text_bytes.endswith((b" ", SPACE_SYMBOL), 0, length):
            length -= 1 if text_bytes[length - 1] == SPACE else len(SPACE_SYMBOL)
        return text[:length], offsets[:length], source_start, int(offsets[length])
