"""Normalise texts into templates: lowercased words with typed placeholders for numbers, names and units."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import lengths_to_offsets, concat_ranges
from wattledger.llm.words import SEQUENCE_MULTIPLIER, compute_fingerprints, split_words

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()

# Units of money, proportion, length, mass, volume, time, speed and energy. Names also match in the plural.
UNIT_SYMBOLS = "$ € £ ¥ % ° usd eur gbp mm cm m km ft feet mg g kg lb lbs oz ml l h mph kph kw mw kwh mwh inches".split()
UNIT_NAMES = """
    dollar cent euro pound yen percent degree millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre inch foot yard mile milligram gram kilogram ton tonne ounce milliliter millilitre
    liter litre cup pint quart gallon second minute hour day week month year watt joule calorie
""".split()

# Common sentence and question openers, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate each find for from he her his how i if in it of on
    she so that the their then there these they this to we what when where which while who why with you
""".split()

# English gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

_NUMBER_ARRAY = pa.array(NUMBER_WORDS)
_UNIT_ARRAY = pa.array(
    [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
)
_OPENER_ARRAY = pa.array(SENTENCE_OPENERS)
_PRONOUN_ARRAY = pa.array(PRONOUNS)
_ANY_PRONOUN, *_PLACEHOLDERS = compute_fingerprints(
    pa.array(["<pronoun>", "<number>", "<unit>", "<name>"])
)[:, 0]

# Numbers and unit symbols become separate words. All other non-letter characters are delimiters.
_WORD_BREAK_PATTERN = r"(\pN+(?:[.,]\pN+)*|[$€£¥%°])|[^\pL\pM]"


@dataclass(frozen=True)
class Windows:
    """Word n-gram windows, each with its source row index, hash and per-slot back-references (``echoes``)."""

    rows: np.ndarray
    hashes: np.ndarray
    echoes: pa.ListArray


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, in either verbatim or template form.

    Attributes:
        words: Hash of each lowercased word, or of the placeholder that replaces it.
        offsets: Start offset of each text in ``words``, followed by the end offset of the last text.
        slots: Positions of the placeholders.
        echoes: Per slot, the distance in words to the value's previous occurrence in the same text, or 0 if none.
        min_slots: Minimum number of slots a window must contain to be compared.
    """

    words: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    echoes: np.ndarray
    min_slots: int

    def windows(
        self, widths: Collection[int], select_starts: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, Windows]]:
        """Yield each width with the windows at the positions that ``select_starts`` picks from all window hashes.

        Windows must have more literal words than slots; otherwise all tables of measurements would match each other.
        """
        hashes = np.zeros(len(self.words) + 1, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = hashes[:-1]
            hashes *= SEQUENCE_MULTIPLIER
            hashes += self.words[width - 1 :]
            if width not in widths:
                continue
            starts = select_starts(hashes)
            row_indices = np.searchsorted(self.offsets, starts, "right") - 1
            first_slots = np.searchsorted(self.slots, starts)
            slot_counts = np.searchsorted(self.slots, starts + width) - first_slots
            is_valid = (
                (starts + width <= self.offsets[row_indices + 1])
                & (slot_counts >= self.min_slots)
                & (2 * slot_counts < width)
            )
            back_refs = self.echoes[
                concat_ranges(first_slots[is_valid], slot_counts[is_valid])
            ]
            back_ref_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(slot_counts[is_valid]), back_refs
            )
            yield width, Windows(
                row_indices[is_valid],
                hashes[starts[is_valid]].view(np.int64),
                back_ref_lists,
            )


def readings(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Tokenize texts into verbatim and template forms, splitting each distinct whitespace-delimited chunk only once."""
    chunks = split_words(texts)
    chunk_words = split_words(
        pc.replace_substring_regex(chunks.vocabulary, _WORD_BREAK_PATTERN, r" \1 ")
    )
    words = pa.ListArray.from_arrays(chunk_words.offsets, chunk_words.ids).take(
        chunks.ids
    )
    word_ids = words.flatten().to_numpy()
    offsets = words.offsets.to_numpy()[chunks.offsets]
    verbatim_hashes, canonical_hashes = _hash_words(chunk_words.vocabulary)
    placeholder_positions = np.flatnonzero(
        np.isin(canonical_hashes, _PLACEHOLDERS)[word_ids]
    )
    template = _build_template(
        canonical_hashes[word_ids],
        offsets,
        placeholder_positions,
        verbatim_hashes[word_ids[placeholder_positions]],
    )
    return (
        TokenizedTexts(
            verbatim_hashes[word_ids],
            offsets,
            template.slots[:0],
            template.echoes[:0],
            min_slots=0,
        ),
        template,
    )


def _hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(words)
    is_number = pc.or_(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(words, 0, 1)),
        pc.is_in(lowercased, _NUMBER_ARRAY),
    )
    is_name = pc.and_not(pc.utf8_is_title(words), pc.is_in(lowercased, _OPENER_ARRAY))
    arrow_masks = (
        pc.is_in(lowercased, _PRONOUN_ARRAY),
        is_number,
        pc.is_in(lowercased, _UNIT_ARRAY),
        is_name,
    )
    verbatim_hashes = compute_fingerprints(lowercased)[:, 0].copy()
    masks = [mask.to_numpy(zero_copy_only=False) for mask in arrow_masks]
    return verbatim_hashes, np.select(
        masks, [_ANY_PRONOUN, *_PLACEHOLDERS], verbatim_hashes
    )


def _build_template(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    placeholder_positions: np.ndarray,
    value_hashes: np.ndarray,
) -> TokenizedTexts:
    """Collapse each run of same-type placeholders into one slot, so that "forty-two" can match "7".

    A merged slot takes the largest back-reference distance among its words. A given name therefore
    refers back to the full name, while two people who share a surname stay distinct.
    """
    is_continuation = (
        word_hashes[placeholder_positions] == word_hashes[placeholder_positions - 1]
    ) & ~np.isin(placeholder_positions, offsets)
    merged_positions = placeholder_positions[is_continuation]
    run_starts = np.flatnonzero(~is_continuation)
    slot_positions = placeholder_positions - np.cumsum(is_continuation)
    offsets = offsets - np.searchsorted(merged_positions, offsets)
    back_refs = np.maximum.reduceat(
        _compute_back_references(value_hashes, slot_positions, offsets), run_starts
    )
    return TokenizedTexts(
        np.delete(word_hashes, merged_positions),
        offsets,
        slot_positions[run_starts],
        back_refs,
        min_slots=1,
    )


def _compute_back_references(
    value_hashes: np.ndarray, slot_positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    order = np.argsort(value_hashes, kind="stable")
    row_indices = np.searchsorted(offsets, slot_positions, "right")[order]
    is_repeat = (np.diff(value_hashes[order]) == 0) & (np.diff(row_indices) == 0)
    back_refs = np.zeros(len(slot_positions), np.int32)
    back_refs[order[1:]] = np.diff(slot_positions[order]) * is_repeat
    return back_refs
