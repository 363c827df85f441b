"""The language of image captions, told from scripts and everyday words.

All work is a handful of regular expressions per caption inside the scan's own
stage; only ten counts cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everyday words of the languages in Latin script, without accents. A word that
# several languages share stands under each of them, so it favours none; the word
# 'a', which most of them have, is left out.
COMMON_WORDS = {
    "en": "the and of to is was are were in it for with on that this these my have has been but "
          "not no do they you i as at from",
    "de": "der die das und ist sind ein eine nicht mit von auf fur ich zu den im es aber wie auch "
          "nach noch haben war was in sie",
    "fr": "le la les de des du un une et est sont pas que pour dans en au je ce ces mes mais avec "
          "sur ont d l apres",
    "es": "el la los las de del un una y es son no que por para en con se mi mis pero muy al como "
          "lo fue estas despues",
    "it": "il la i gli le di del un una e sono no non che per in con si mi ma molto della al dei miei "
          "questi come l dopo ho",
    "pt": "o os as de do da um uma e sao nao que por para em com se mas muito no na ao meus "
          "minhas foi como depois estas ja",
    "nl": "de het een en in is zijn niet van voor op met ik te in die dat maar er nog mijn deze na ook "
          "aan was naar om heb je",
}
# Letter groups typical of each language; they decide between equal word counts.
TYPICAL_LETTERS = {
    "en": r"th|wh|sh|ght|ing\b|ed\b|ly\b|ck",
    "de": r"sch|cht|ung\b|lich|tz|pf|ei|en\b",
    "fr": r"eux|eau|oi|ou|ai|ez\b|qu|ien",
    "es": r"cion|dad\b|ue[nlr]|ll|os\b|as\b|aron\b|ieron\b",
    "it": r"zion|gli|cch|tt|zz|ato\b|ono\b|are\b",
    "pt": r"cao\b|coes\b|nh|lh|dade\b|ei|ou\b|am\b|os\b|as\b",
    "nl": r"ij|aa|oe|ee|ui|heid\b|sch|tje",
}
LANGUAGES = [*COMMON_WORDS, "ru", "ja", "und"]
MIN_LETTERS = 10

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def caption_language(caption: Column) -> Column:
    """The language code of `caption`; 'und' below ten letters.

    Case, accents' encoding and outer white space play no part. A caption without
    any sign of a language counts as English, the usual one, and a bare link as
    'und'.
    """
    plain = F.regexp_replace(F.translate(F.lower(caption), _ACCENTED, _PLAIN), r"\p{M}", "")
    words = F.regexp_replace(plain, r"(https?://|www\.)\S+", " ")
    scores = [F.struct(_count(words, rf"\b({'|'.join(COMMON_WORDS[code].split())})\b").alias("words"),
                       _count(words, TYPICAL_LETTERS[code]).alias("letters"),
                       F.lit(-rank).alias("rank"), F.lit(code).alias("code"))
              for rank, code in enumerate(COMMON_WORDS)]
    latin = _count(words, r"\p{IsLatin}")
    return (F.when(_count(caption, r"\p{L}") < MIN_LETTERS, "und")
            .when(_count(words, r"\p{L}") == 0, "und")
            .when(_count(words, r"\p{IsCyrillic}") > latin, "ru")
            .when(_count(words, r"[\p{IsHiragana}\p{IsKatakana}\p{IsHan}]") > latin, "ja")
            .otherwise(F.greatest(*scores)["code"]))


def caption_languages(captions: DataFrame) -> DataFrame:
    """(lang, n_captions, share) for each of the ten labels, also those without captions."""
    labelled = captions.where("description != ''").select(caption_language(F.col("description")).alias("lang"))
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_captions"))
    labels = captions.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, LANGUAGES))).alias("lang"))
    filled = labels.join(counts, "lang", "left").fillna(0, ["n_captions"])
    total = filled.agg(F.sum("n_captions").alias("_total"))
    return filled.crossJoin(total).select(
        "lang", "n_captions", F.try_divide(F.col("n_captions").cast("double"), "_total").alias("share"))
