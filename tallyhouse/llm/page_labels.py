"""Weak labels for crawled pages, used to learn URL templates when no hand-labelled data exists."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, try_divide

from tallyhouse.functions.binding import let
from tallyhouse.llm.expressions import sanitize_text, word_count
from tallyhouse.llm.quality import SYMBOL_PATTERN

# Words that indicate gambling, drug, adult and advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)
MAX_SYMBOLS_PER_WORD = 0.1

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def is_low_quality_page(html: str = "html") -> Column:
    """Return whether a page's visible text has a spam word or a high symbol-to-word ratio; null if it has no words."""

    def is_low_quality(visible_text: Column) -> Column:
        symbols_per_word = try_divide(
            regexp_count(visible_text, lit(SYMBOL_PATTERN)), word_count(visible_text)
        )
        return (symbols_per_word > MAX_SYMBOLS_PER_WORD) | visible_text.rlike(
            rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b"
        )

    return let(
        regexp_replace(sanitize_text(html), _MARKUP_PATTERN, " "), is_low_quality
    )
