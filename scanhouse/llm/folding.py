"""Normalize obfuscated words (homoglyphs, leetspeak, diacritics) to a canonical spelling."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and small-capital homoglyphs of Latin letters. "l" maps to "i"
# because the digit 1 can represent either.
_HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еєεᴇ",
    "g": "ɡɢ",
    "h": "нһʜ",
    "i": "іӏιıɪlłʟ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "m": "мμᴍ",
    "n": "пηɴ",
    "o": "оοσøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TO_LETTERS = str.maketrans("01345789@$", "oieastbgas")
_SYMBOLS_TO_SPACES = str.maketrans("@$", "  ")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")


class _LazyNormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", chr(codepoint)).casefold()
        )
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        self[codepoint] = "".join(
            (
                _HOMOGLYPH_TO_LATIN.get(char, char)
                if char.isalnum() or char in "@$"
                else " "
            )
            for char in base_chars
        )
        return self[codepoint]


_NORMALIZATION_TABLE = _LazyNormalizationTable()


def normalize_words(text: str | None) -> list[str]:
    """Tokenize text after case folding, stripping accents and invisible characters, and decoding homoglyphs and leetspeak."""
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, (text or "").translate(_NORMALIZATION_TABLE)
    ).split()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols only when adjacent to a letter, excluding @mentions and runs of three or more symbols."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    is_separator = (
        len(run[0]) > 2
        and not run[0].strip("@$")
        or run[0] == "@"
        and not follows_letter
    )
    is_leetspeak = (follows_letter or precedes_letter) and not is_separator
    return run[0].translate(
        _LEETSPEAK_TO_LETTERS if is_leetspeak else _SYMBOLS_TO_SPACES
    )
