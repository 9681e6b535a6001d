"""Cheap, noisy labelling functions for toxicity: lexicons and regex patterns that either vote or abstain."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import to_binary_array, to_bytes_and_offsets, lengths_to_offsets

# Common abusive English words, by category.
LEXICONS = {
    "insults": (
        "cretin",
        "dimwit",
        "halfwit",
        "idiot",
        "idiots",
        "imbecile",
        "moron",
        "morons",
        "scum",
        "scumbag",
    ),
    "name_calling": (
        "clown",
        "coward",
        "creep",
        "fool",
        "freak",
        "jerk",
        "liar",
        "loser",
        "parasite",
        "vermin",
    ),
    "contempt": (
        "disgusting",
        "dumb",
        "filth",
        "garbage",
        "pathetic",
        "stupid",
        "trash",
        "ugly",
        "vile",
        "worthless",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "damn",
        "fuck",
        "fucking",
        "shit",
        "wanker",
    ),
}

# RE2 patterns for English phrases that are often abusive, matched against lowercased text.
PATTERNS = {
    "attack": r"you(?: are|'re|r) (?:such |so |an? )*(?:idiot|moron|stupid|dumb|ugly|loser|worthless|pathetic)",
    "threat": r"(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you",
    "death_wish": r"kill yourself|drop dead|hope you die",
    "dismissal": r"shut up|get lost|go to hell|nobody (?:likes|wants) you",
    "masked_profanity": r"f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole",
}

# A lexicon term is either a whole word or a prefix of one of these lengths followed by "*".
STEM_LENGTHS = (4, 5, 6, 7)

# Rates are hits per 100 words. This is added to each word count to smooth the rates of short texts.
_EXTRA_WORD_COUNT = 100

# Each lexicon has two labelling functions, with these (minimum hits, minimum rate) thresholds.
_VOTE_STRENGTHS = {"mentioned": (1, 0.2), "repeated": (2, 0.6)}

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """Lowercased alphanumeric tokens. Per token, ``owners`` indexes ``texts`` and ``codes`` indexes ``distinct``."""

    texts: pa.StringArray
    distinct: pa.StringArray
    owners: np.ndarray
    codes: np.ndarray
    rate_per_hit: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        texts = pc.utf8_lower(texts)
        data, offsets = to_bytes_and_offsets(
            pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        )
        in_word = _IS_WORD_BYTE[data]
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[offsets] = False
        starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
        ends = (
            np.flatnonzero(
                in_word & ~(np.append(in_word[1:], False) & prev_in_word[1:])
            )
            + 1
        )
        encoded = (
            to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
            .view(pa.string())
            .dictionary_encode()
        )
        counts = np.diff(np.searchsorted(starts, offsets))
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return cls(
            texts,
            encoded.dictionary,
            text_indices,
            encoded.indices.to_numpy(),
            100 / (counts + _EXTRA_WORD_COUNT),
        )

    def terms(self) -> Iterator[pa.StringArray]:
        """Yield the distinct words, then their stems of each length (null where a word is too short)."""
        yield self.distinct
        lengths = pc.utf8_length(self.distinct)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def tally(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, group id, token count) arrays, given a group id for each distinct word."""
        pairs, counts = np.unique(
            self.owners << 32 | group_ids[self.codes], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of labelling functions. Votes are packed into a bitmask in the order of ``names``."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [
            *(
                f"{lexicon} {strength}"
                for strength in _VOTE_STRENGTHS
                for lexicon in self.lexicons
            ),
            *self.patterns,
        ]

    def hits(self, tokens: TokenizedTexts) -> np.ndarray:
        """Count the tokens in each text that match each lexicon."""
        term_masks: dict[str, int] = {}
        for i, terms in enumerate(self.lexicons.values()):
            term_masks |= {term: term_masks.get(term, 0) | 1 << i for term in terms}
        vocabulary = pa.array(list(term_masks), pa.string())
        masks = np.array([*term_masks.values(), 0])
        matched_masks = [
            masks[pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()]
            for terms in tokens.terms()
        ]
        word_masks = np.bitwise_or.reduce(matched_masks)[tokens.codes]
        hit_indices = np.flatnonzero(word_masks)
        hits = np.zeros((len(tokens.texts), len(self.lexicons)))
        np.add.at(
            hits,
            tokens.owners[hit_indices],
            word_masks[hit_indices, None] >> np.arange(len(self.lexicons)) & 1,
        )
        return hits

    def vote(self, tokens: TokenizedTexts) -> np.ndarray:
        hits = self.hits(tokens)
        rates = hits * tokens.rate_per_hit[:, None]
        lexicon_votes = [
            (hits >= min_hits) & (rates >= min_rate)
            for min_hits, min_rate in _VOTE_STRENGTHS.values()
        ]
        pattern_votes = np.zeros((len(tokens.texts), len(self.patterns)), bool)
        candidates = np.flatnonzero(
            pc.match_substring_regex(tokens.texts, "|".join(self.patterns.values()))
        )
        for i, pattern in enumerate(self.patterns.values()):
            pattern_votes[candidates, i] = pc.match_substring_regex(
                tokens.texts.take(candidates), pattern
            )
        return np.hstack([*lexicon_votes, pattern_votes]) @ (
            1 << np.arange(len(self.names))
        )

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        return votes[:, None] >> np.arange(len(self.names)) & 1
