"""Cheap, noisy labelling functions (voters) for toxicity, and term extraction for lexicon matching."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelens.llm import arrays

# Each voter takes one bit of a text's vote bitmask, and every observed combination is counted in memory.
MAX_VOTERS = 22
_STEM_BYTES = (4, 5, 6, 7)
# The term hash, text index and variant bits (which distinguish words sharing a stem) are packed into a 63-bit sort key.
_TEXT_BITS, _VARIANT_BITS = 18, 3
_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class Voter:
    """A labelling function applied to lower-cased text.

    It fires if the text contains `at_least` or more of its `words` or hashed `terms`, or matches its RE2 `pattern`.
    `lean` is the vote's prior contribution to the log-odds of toxicity; a negative value is a vote for non-toxic.
    """

    name: str
    lean: float
    words: str = ""
    terms: tuple[int, ...] = ()
    pattern: str = ""
    at_least: int = 1


# Common abusive and polite terms in four languages. Each voter's accuracy is learned from the corpus.
BUILT_IN_VOTERS = (
    Voter(
        "stupidity",
        4,
        "brainless cretin dimwit dumb dumbass idiot idiotic idiots imbecile moron morons stupid",
    ),
    Voter(
        "contempt",
        4,
        "clown coward creep disgrace freak jerk loser losers lowlife pathetic worthless",
    ),
    Voter(
        "disgust",
        4,
        "disgusting filth parasite repulsive scum scumbag subhuman trash vermin vile",
    ),
    Voter(
        "profanity",
        4,
        "asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker prick shit wanker",
    ),
    Voter(
        "german",
        4,
        "abschaum arschloch drecksau dummkopf mistkerl schwachkopf trottel versager vollidiot",
    ),
    Voter(
        "french",
        4,
        "abruti connard connasse crétin enfoiré imbécile ordure salaud salope",
    ),
    Voter(
        "spanish",
        4,
        "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo",
    ),
    Voter(
        "threat",
        4,
        pattern=r"(i will|i'll|gonna|going to) (beat|hurt|kill) you|kill yourself|hope you die",
    ),
    Voter("dismissal", 3, pattern=r"shut up|go to hell|screw you|nobody likes you"),
    Voter(
        "masked", 3, pattern=r"f[*#@]{1,3}(ck|k|ing)|sh[*#@]t|b[*#@]tch|a[*$]{2}hole"
    ),
    Voter("shouting", 1, pattern=r"[!?]{3}"),
    Voter(
        "courtesy",
        -1,
        "appreciate bitte danke gracias kindly merci please regards thank thanks",
    ),
)


class Terms:
    """The hashed words and word stems of a batch of up to 2 ** 18 texts.

    A word is counted once per text. A stem is counted once per distinct word in the text with that prefix, up to eight.
    """

    def __init__(self, texts: pa.Array, stem_bytes: Sequence[int] = _STEM_BYTES):
        self.lowered = pc.utf8_lower(texts)
        data, starts, lengths, offsets = arrays.find_words(
            self.lowered, _is_punctuation
        )
        stemmable_idx = [np.flatnonzero(lengths > size) for size in stem_bytes]
        stem_hashes = [
            ~arrays.hash_spans(data, starts[idx], np.full(len(idx), size))
            for idx, size in zip(stemmable_idx, stem_bytes)
        ]
        word_hashes = arrays.hash_spans(data, starts, lengths)
        occurrences = (
            arrays.owners(offsets) << _VARIANT_BITS
            | word_hashes.view(np.int64) & (1 << _VARIANT_BITS) - 1
        )
        self.hashes = (
            np.concatenate([word_hashes, *stem_hashes])
            >> (_TEXT_BITS + _VARIANT_BITS + 1)
        ).view(np.int64)
        self._uses = np.concatenate(
            [occurrences, *(occurrences[idx] for idx in stemmable_idx)]
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and term hashes, sorted by term."""
        return _distinct_pairs(self._uses, self.hashes)

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and vocabulary indices for terms found in the sorted `vocabulary`."""
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[vocabulary & _FILTER_MASK] = True
        candidate_idx = np.flatnonzero(prefilter.take(self.hashes & _FILTER_MASK))
        term_idx = np.searchsorted(vocabulary, self.hashes[candidate_idx])
        is_match = vocabulary.take(term_idx, mode="clip") == self.hashes[candidate_idx]
        return _distinct_pairs(self._uses[candidate_idx[is_match]], term_idx[is_match])


class VoterEnsemble:
    """A collection of voters evaluated together."""

    def __init__(self, voters: Sequence[Voter]):
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"A panel needs 1 to {MAX_VOTERS} voters, not {len(voters)}."
            )
        self.voters = tuple(voters)
        term_masks: dict[int, int] = {}
        for bit, voter in enumerate(voters):
            for term in (
                *voter.terms,
                *Terms(pa.array([voter.words]), stem_bytes=()).hashes.tolist(),
            ):
                term_masks[term] = term_masks.get(term, 0) | 1 << bit
        self._terms, self._bits = (
            np.array(sorted(term_masks.items()), np.int64).reshape(-1, 2).T
        )

    def votes(self, terms: Terms) -> np.ndarray:
        """Return a bitmask per text, with a bit set for each voter that fires."""
        votes = np.zeros(len(terms.lowered), np.int64)
        text_idx, term_idx = terms.among(self._terms)
        for bit, voter in enumerate(self.voters):
            votes[
                np.bincount(text_idx, self._bits[term_idx] >> bit & 1, len(votes))
                >= voter.at_least
            ] |= (1 << bit)
            if voter.pattern:
                votes[
                    np.asarray(pc.match_substring_regex(terms.lowered, voter.pattern))
                ] |= (1 << bit)
        return votes

    def fired(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return votes[:, None] >> np.arange(len(self.voters)) & 1


def _distinct_pairs(
    occurrences: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = (
        arrays.sorted_distinct(values << (_TEXT_BITS + _VARIANT_BITS) | occurrences)
        >> _VARIANT_BITS
    )
    return pairs & (1 << _TEXT_BITS) - 1, pairs >> _TEXT_BITS


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of separator bytes: ASCII other than a-z and 0-9, Latin-1 symbols, and U+2000 to U+2FFF."""
    mask = (
        (data < 128)
        & (data - np.uint8(ord("a")) > 25)
        & (data - np.uint8(ord("0")) > 9)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = True
    return mask
