"""Canonicalize texts into token templates with typed placeholders for numbers, names and units."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.kernels import ragged
from corate.llm.kernels.words import ngram_hashes, hash_spans, range_hashes

# English words treated as slot values even though they are not digits, unit signs or capitalized.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    half twice dozen"""
UNIT_SYMBOLS = "mm cm m km ft feet inches mi mg g kg lb lbs oz ml l ms sec min h hr mph kph kb mb gb usd eur percent"
UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile gram
    kilogram ounce pound ton liter litre cup pint gallon second minute hour day week month year cent dollar euro
    degree"""
# Pronouns vary with the name they refer to, so they are all normalized to the same token.
PRONOUNS = "he she they him her them his hers their"

NUMBER, NAME, UNIT, PRONOUN = 1, 2, 3, 4
_GAP, _DIGIT, _SIGN, _IDEOGRAPH, _LETTER, _CAPITAL = range(6)
# Code points at or above this value include no letters or digits.
_N_CODE_POINTS = 0x32400


class Tokens(NamedTuple):
    """Tokenized texts: each token's lowercase hash and slot type (0 for plain tokens), plus per-text offsets."""

    values: np.ndarray
    slot_types: np.ndarray
    offsets: np.ndarray

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the literal and template hashes of each ``width``-token window. Windows may cross text boundaries."""
        return ngram_hashes(self.values, width), ngram_hashes(self._shapes(), width)

    def wide_templates(
        self, width: int, n_plain: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, start indices and widths of templates extended beyond ``width`` tokens.

        Each window with fewer than ``n_plain`` plain (non-slot) tokens is extended until it has exactly that many, once
        forward and once backward. Windows may cross text boundaries.
        """
        is_plain = self.slot_types == 0
        plain_idx = np.flatnonzero(is_plain)
        n_plain_before = ragged.lengths_to_offsets(is_plain)
        slot_heavy_starts = np.flatnonzero(
            n_plain_before[width:] - n_plain_before[:-width] < n_plain
        )
        forward_starts = slot_heavy_starts[
            n_plain_before[slot_heavy_starts] + n_plain <= len(plain_idx)
        ]
        backward_ends = (
            slot_heavy_starts[n_plain_before[slot_heavy_starts + width] >= n_plain]
            + width
        )
        starts = np.append(
            forward_starts, plain_idx[n_plain_before[backward_ends] - n_plain]
        )
        widths = (
            np.append(
                plain_idx[n_plain_before[forward_starts] + n_plain - 1] + 1,
                backward_ends,
            )
            - starts
        )
        return range_hashes(self._shapes(), starts, widths), starts, widths

    def slot_values(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Concatenate the given windows, keeping slot values and replacing plain tokens with 0."""
        token_idx = ragged.concat_ranges(starts, widths)
        return np.where(self.slot_types[token_idx] > 0, self.values[token_idx], 0).view(
            np.int64
        )

    def _shapes(self) -> np.ndarray:
        return np.where(self.slot_types > 0, self.slot_types, self.values)


class Canonicalizer:
    """Tokenize texts into letter runs, numbers, unit signs and single ideographs, and assign slot types."""

    def __init__(self):
        characters = list(map(chr, range(_N_CODE_POINTS)))
        self._classes = np.array(
            [_class_of(character) for character in characters], np.uint8
        )
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters]
        ).astype(np.uint16)
        units = f"{UNIT_SYMBOLS} {UNIT_NOUNS} " + " ".join(
            noun + "s" for noun in UNIT_NOUNS.split()
        )
        self._listed, _, offsets = self._split(
            pa.array([NUMBER_WORDS, units, PRONOUNS])
        )
        self._listed_types = np.append(
            np.repeat([NUMBER, UNIT, PRONOUN], np.diff(offsets)), 0
        ).astype(np.uint8)

    def tokens(self, texts: pa.Array) -> Tokens:
        values, first_char_classes, offsets = self._split(texts)
        slot_type_by_class = np.zeros(_CAPITAL + 1, np.uint8)
        slot_type_by_class[[_DIGIT, _SIGN, _CAPITAL]] = NUMBER, UNIT, NAME
        lexicon_types = self._listed_types[
            pc.index_in(values, pa.array(self._listed)).fill_null(-1).to_numpy()
        ]
        slot_types = np.where(
            lexicon_types > 0, lexicon_types, slot_type_by_class[first_char_classes]
        )
        is_pronoun = lexicon_types == PRONOUN
        values[is_pronoun], slot_types[is_pronoun] = PRONOUN, 0
        return Tokens(values, slot_types, offsets)

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token hashes, the class of each token's first character, and per-text offsets."""
        code_points = np.frombuffer(
            ragged.unpack(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_offsets = ragged.lengths_to_offsets(
            pc.utf8_length(texts).fill_null(0).to_numpy()
        )
        classes = self._classes.take(code_points, mode="clip")
        uncased_classes = np.minimum(classes, _LETTER)
        between_digits = (
            np.flatnonzero(
                (uncased_classes[:-2] == _DIGIT) & (uncased_classes[2:] == _DIGIT)
            )
            + 1
        )
        in_same_text = ~np.isin(between_digits, char_offsets) & ~np.isin(
            between_digits + 1, char_offsets
        )
        uncased_classes[
            between_digits[
                in_same_text
                & np.isin(code_points[between_digits], [ord("."), ord(",")])
            ]
        ] = _DIGIT
        is_boundary = np.append(
            ragged.run_start_mask(uncased_classes) | (uncased_classes == _IDEOGRAPH),
            True,
        )
        is_boundary[char_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (uncased_classes != _GAP))
        ends = np.flatnonzero(is_boundary[1:] & (uncased_classes != _GAP)) + 1
        values = hash_spans(
            self._folded.take(code_points, mode="clip").view(np.uint8),
            2 * starts,
            2 * ends,
        )
        return values, classes[starts], np.searchsorted(starts, char_offsets)


def _class_of(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Nd":
        return _DIGIT
    if category == "Sc" or character in "%°":
        return _SIGN
    if category in ("Lu", "Lt"):
        return _CAPITAL
    if category[0] in "LM":
        return _IDEOGRAPH if "\u2e80" <= character <= "\u9fff" else _LETTER
    return _GAP
