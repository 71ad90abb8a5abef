"""Line-first cleaning of web text, in built-in SQL functions only.

Lines are judged one by one: menus, lines full of symbols, site boilerplate and
lines in which no sentence ends go. A document that loses too much of its text
this way is rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import beside

BLANKS = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Only lines with two or more of these can be menus or table rows.
SEPARATORS = r"[|»›•·].*[|»›•·]"
# Quotations, whose marks separate nothing, in either direction of the marks.
QUOTED = r"«([^«»]*)»|»([^«»]*)«|‹([^‹›]*)›|›([^‹›]*)‹"
# Bars and bullets separate wherever they stand. Guillemets and middle dots also occur in
# running text; they separate a line that is short pieces throughout, none of them a
# sentence that another one follows. A dot within a word, as in Catalan, does not.
_PIECE = r"(?:(?![.!?…。！？][\x20\x09-\x0D])(?:[^|»›•·«‹]|(?<=\p{L})·(?=\p{L}))){0,40}+"
MENU = r"[|•].*[|•]|^" + _PIECE + "(?:[|»›•·]" + _PIECE + r"){2,}+$"
# Characters that running text has few of.
NOISE = r"[#*$%&|<>{}=~^\\@_!]"
# The end of a sentence somewhere in the line, also before closing quotes and brackets.
SENTENCE_END = r"[.!?…:;。！？]['\"’”»)\]]*(?:" + BLANKS + "|$)"
# Phrases of site furniture, in lower case. They also occur in sentences about something
# else: a line is furniture if at least a third of it is such phrases.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
    "use cookies", "accept cookies", "enable javascript", "subscribe to our", "sign up for", "log in to", "click here",
    "read more", "share this", "follow us on", "add to cart", "back to top", "skip to content", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "mehr lesen", "weiterlesen", "in den warenkorb", "cookies akzeptieren",
    "tous droits réservés", "politique de confidentialité", "mentions légales", "lire la suite", "ajouter au panier", "accepter les cookies",
    "todos los derechos reservados", "política de privacidad", "aviso legal", "leer más", "añadir al carrito", "aceptar cookies",
]


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, mostly symbols, boilerplate or no sentence."""
    named = F.lit(False)
    for phrase in BOILERPLATE:
        named = named | F.contains(F.lower(line), F.lit(phrase))
    rest = F.regexp_replace(F.lower(line), "|".join(BOILERPLATE), "")
    furniture = named & (F.length(rest) * 3 <= F.length(line) * 2)
    return (
        ~line.rlike(SENTENCE_END)
        | (line.rlike(SEPARATORS) & F.regexp_replace(line, QUOTED, "$1$2$3$4").rlike(MENU))
        | (F.regexp_count(line, F.lit(NOISE)) * 10 > F.length(line))
        | furniture
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of non-blank characters. ``n_repeat_words`` counts the words in
    three-word sequences that the text has at least twice. Columns of these names
    are replaced; a null text counts as empty.
    """
    return beside(docs, text_col, MEASURES, _measured)


def _measured(texts: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_BLANK))
    words = F.filter(F.split(text, BLANKS + "+"), lambda w: w != "")
    none = F.expr("cast(array() as array<int>)")
    # Sequences as (hash, position), sorted so that equal ones are neighbours.
    sequences = F.when(
        F.size("words") > 2,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")),
        ),
    )
    repeated = F.filter(
        F.transform("ordered", lambda s, i: F.when((s.h == F.get("ordered", i - 1).h) | (s.h == F.get("ordered", i + 1).h), s["at"])),
        lambda at: at.isNotNull(),
    )
    covered = F.array_distinct(F.flatten(F.array("places", F.transform("places", lambda i: i + 1), F.transform("places", lambda i: i + 2))))
    return (
        texts.withColumns({"words": words, "lines": lines})
        .withColumn("ordered", F.sort_array(sequences))
        .withColumn("places", F.coalesce(repeated, none))
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.regexp_replace(text, BLANKS + "+", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": F.size(covered).cast("long"),
            }
        )
    )


def clean_lines(docs: DataFrame, text_col: str = "text", max_loss: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with the measures of ``text_measures`` and ``clean_text`` (the lines that
    pass; blank lines stay), ``lost`` (the share of non-blank characters removed),
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated`` of
    them in repeated sequences) and ``kept``: neither that nor a loss over ``max_loss``.

    Every row is judged by itself, repeated ones alike. A null text stays null and is
    not kept. Columns of the added names are replaced.
    """
    lines = F.split(F.col(text_col), "\n")
    clean = F.array_join(F.filter(lines, lambda x: ~x.rlike(NOT_BLANK) | ~line_fails(x)), "\n")
    left = F.length(F.regexp_replace("clean_text", BLANKS + "+", ""))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        text_measures(docs.withColumn("clean_text", clean), text_col)
        .withColumn("lost", F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_loss))
    )
