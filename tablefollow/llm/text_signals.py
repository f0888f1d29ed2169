"""Word, character and line counts used as text quality signals."""

from collections import Counter
from operator import eq
from string import ascii_letters, ascii_uppercase, digits, whitespace
from typing import NamedTuple

from pyspark.sql import Column

from tablefollow.llm.arrays import make_rowwise_udf
from tablefollow.llm.documents import text_bytes

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to a in is that it for was on are as with be this by from or
    der die das und den von zu mit ist sich des auf für nicht ein im dem
    le la les de et un une du que qui dans pour sur en est
    el los las y del se por con no una para es""".encode().split()
)

_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTERS = whitespace.encode() + bytes(range(0x80, 0xC0))
_LETTER_STARTS = ascii_letters.encode() + bytes(range(0xC0, 0x100))
_LINE_ENDS = tuple(mark.encode() for mark in '.!?"”。')


class TextSignals(NamedTuple):
    """Quality signals for one text. Capitals are A-Z; non-ASCII characters count as letters."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_stop_words: int
    n_doubled_words: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_lines: int
    n_closed_lines: int
    longest_line: int


def compute_signals() -> Column:
    """Return the :class:`TextSignals` of the whole text as a struct; all zero for a null text."""
    return make_rowwise_udf(
        measure, ", ".join(f"{name} long" for name in TextSignals._fields)
    )(text_bytes())


def measure(text: bytes) -> TextSignals:
    """Compute the quality signals of a UTF-8 text. Blank lines are not counted as lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return TextSignals(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_NOT_WORD_CHARACTERS),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_stop_words=sum(map(STOP_WORDS.__contains__, words)),
        n_doubled_words=sum(map(eq, words, words[1:])),
        n_letters=count_bytes(_LETTER_STARTS),
        n_capitals=count_bytes(ascii_uppercase.encode()),
        n_digits=count_bytes(digits.encode()),
        n_exclamations=text.count(b"!"),
        n_lines=len(lines),
        n_closed_lines=sum(line.rstrip().endswith(_LINE_ENDS) for line in lines),
        longest_line=max(map(len, lines), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [
        start for start, count in enumerate(map(counts.get, trigrams)) if count > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
