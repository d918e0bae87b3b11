"""Judging page addresses by host rules and a weighted vocabulary.

Rules for a host and path prefix come first; the longest one that fits decides. For the other
addresses an Aho-Corasick automaton finds all vocabulary terms in one pass. A term counts only
where it stands alone, with no letter or digit beside it. One strict term blocks an address, as
do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.tables import table

# English, German, French and Spanish terms; all can be replaced by a caller's own.
STRICT_TERMS = ("porn", "porno", "pornos", "xxx", "hentai", "casino", "viagra", "cialis", "malware", "warez", "phishing", "spam", "escort",
                "escorts", "spielbank", "bordell", "putas")
SOFT_TERMS = ("adult", "adults", "sexy", "nude", "nudes", "bet", "bets", "betting", "poker", "slots", "jackpot", "loan", "loans", "payday", "pills",
              "pharmacy", "torrent", "torrents", "crack", "cracked", "keygen", "cheap", "free", "win", "bonus", "dating", "farm", "seo",
              "wetten", "kredit", "kostenlos", "gratis", "billig", "nackt", "gewinn", "apotheke",
              "paris-sportifs", "gratuit", "rencontres", "pharmacie", "gagner", "nue",
              "apuestas", "barato", "baratas", "ganar", "farmacia", "citas", "desnuda", "dinero")
SOFT_LIMIT = 2

#: Verdict, host suffix with the path prefix behind it.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL when none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def count_terms(urls: DataFrame, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """Add ``strict_hits`` and ``soft_hits``, the numbers of different terms in column ``url``."""
    terms = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, 0)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        at = None
        for batch in batches:
            at = batch.schema.get_field_index("url") if at is None else at
            hits: tuple[list[int], list[int]] = ([], [])
            for url in batch.column(at).to_pylist():
                text, found = (url or "").lower(), set()
                for end, (term, kind) in automaton.iter(text):
                    start = end - len(term) + 1
                    if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
                        found.add((term, kind))
                for kind in (0, 1):
                    hits[kind].append(sum(k == kind for _, k in found))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(h, pa.int32()) for h in hits)],
                                             names=[*batch.schema.names, "strict_hits", "soft_hits"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(count, f"{fields}, strict_hits int, soft_hits int")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Judge every page of a table with ``page_id`` and ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL when none fits), ``verdict``
    (``allow`` or ``block``), ``strict_hits`` and ``soft_hits``. A NULL or unreadable address has
    an empty host and path; its text is still searched for terms. Other columns are ignored,
    repeated pages are judged alike, and an empty table gives an empty result.
    """
    counted = count_terms(pages.select("page_id", "url"), strict, soft)
    host, path = host_and_path(F.col("url"))
    split = counted.withColumns({"host": host, "path": path})
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = (F.col("strict_hits") >= 1) | (F.col("soft_hits") >= soft_limit)
    own = F.when(blocked, "block").otherwise("allow")
    return split.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, own).alias("verdict"),
                        "strict_hits", "soft_hits")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the addresses of table ``pages``."""
    return judge_urls(table(spark, folder, "pages"))
