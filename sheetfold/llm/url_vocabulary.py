"""URL filter: host and path rules first, then a weighted vocabulary.

The vocabulary has strict terms, one of which rejects a URL, and soft terms,
of which several different ones must occur.  Vague terms, common in ordinary pages
or in pages about unwanted ones, count as one soft term together.  One Aho-Corasick pass finds all
terms and their plurals.  A hit counts between boundaries, so ``bet`` is not
found in ``alphabet``, or as part of a name that terms and linking words fill
from end to end, as in ``bestfreebets``.  Stems are strict terms that
hardly any other word starts or ends with; one boundary is enough for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import map_texts

# Parts of words that mark a page as unwanted at the start or end of a word.
STRICT_STEMS = ("porn", "porno", "hentai", "xvideo", "xhamster", "camgirl", "camwhore", "blowjob", "handjob", "cumshot", "gangbang", "warez")
# Words that start or end with a stem by chance: places in France, and Thai names.
HARMLESS = ("pornic", "pornichet", "pornchai", "pornpimol", "pornsak", "pornthip", "duangporn", "siriporn", "somporn", "suporn", "wilaiporn")
# Terms that mark a page as unwanted on their own, as whole words.
STRICT_TERMS = (
    "xxx", "escorts", "keygen", "creampie", "deepthroat", "milf", "nsfw", "sexcam", "sexchat", "sexshop", "sextube", "upskirt",
)
# Terms that are common in unwanted pages, but also in others.
SOFT_TERMS = (
    # Adult pages and dating
    "bdsm", "boobs", "busty", "cams", "dildo", "erotic", "erotica", "escort", "fetish", "flirt", "fuck", "hardcore",
    "hookup", "horny", "kinky", "naked", "naughty", "nude", "onlyfans", "playboy", "pussy", "sexy", "slut", "stripper", "swinger", "tits",
    "topless", "uncensored", "whore",
    # Gambling
    "baccarat", "bet", "betting", "bingo", "blackjack", "bookmaker", "casino", "gamble", "gambling", "jackpot", "lottery", "lotto",
    "poker", "roulette", "sportsbook", "wager",
    # Medicines, money and goods that unwanted mail offers
    "cialis", "forex", "giveaway", "kamagra", "levitra", "payday", "pill", "replica", "steroid", "tramadol", "valium",
    "viagra", "weightloss", "xanax",
    # Copies, cracks and advertising
    "activator", "backlink", "cracked", "nulled", "popup", "torrent",
)
# Terms that only mean something beside a soft one: any number of them counts once.
VAGUE_TERMS = (
    "adult", "adware", "amateur", "bonus", "cheap", "clickbait", "crack", "dating", "free", "loan", "malware", "phishing", "sex", "slot", "spam",
    "spyware", "webcam", "win",
)
# Words that join terms to a name without being terms.
LINKS = ("best", "big", "club", "for", "get", "hot", "hub", "live", "my", "now", "online", "play", "real", "shop", "site", "the", "top", "tube", "video", "vip", "world", "your")


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for the host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def plural(term: str) -> str:
    if term.endswith(("s", "x", "z", "ch", "sh")):
        return term + "es"
    return term[:-1] + "ies" if term.endswith("y") and term[-2:-1] not in tuple("aeiou") else term + "s"


def term_counter(strict: Sequence[str], soft: Sequence[str], stems: Sequence[str] = (), vague: Sequence[str] = ()):
    """A function from URLs to the numbers of distinct strict and soft terms in them.

    A term and its plural are one term, and so are all vague terms together.
    """
    import ahocorasick

    link, mild, hard, stem, harmless = range(5)
    machine, known = ahocorasick.Automaton(), {}
    for terms, kind in ((LINKS, link), (vague, mild), (soft, mild), (strict, hard), (stems, stem), (HARMLESS, harmless)):
        for term in map(str.lower, terms):
            known[term] = term, kind
    for term, entry in list(known.items()):
        if entry[1] in (mild, hard, stem):
            known.setdefault(plural(term), entry)
    known.update({form: ("", kind) for form, (term, kind) in known.items() if term in vague})
    for form, (term, kind) in known.items():
        machine.add_word(form, (len(form), term, kind))
    machine.make_automaton()

    def found_in(text: str) -> set[tuple[bool, str]]:
        hits = [(last + 1 - size, last + 1, term, kind) for last, (size, term, kind) in machine.iter(text)]
        if not hits:
            return set()

        def edge(at: int) -> bool:
            return at in (0, len(text)) or not (text[at - 1].isalnum() and text[at].isalnum())

        # Places that terms reach without a gap from a boundary before them, and from one after them.
        left, right = set(), set()
        for start, end, _, kind in sorted(hits):
            if kind != harmless and (start in left or edge(start)):
                left.add(end)
        for start, end, _, kind in sorted(hits, key=lambda h: -h[1]):
            if kind != harmless and (end in right or edge(end)):
                right.add(start)
        spared = [(a, b) for a, b, _, kind in hits if kind == harmless and edge(a) and edge(b)]
        found = set()
        for start, end, term, kind in hits:
            if kind in (link, harmless) or any(a <= start and end <= b for a, b in spared):
                continue
            if (kind == stem and (edge(start) or edge(end))) or ((edge(start) or start in left) and (edge(end) or end in right)):
                found.add((kind != mild, term))
        return found

    def count(urls: list) -> dict[str, pa.Array]:
        found = [found_in((url or b"").decode("utf-8", "replace").lower()) for url in urls]
        n_strict = [sum(s for s, _ in f) for f in found]
        return {
            "n_strict": pa.array(n_strict, pa.int32()),
            "n_soft": pa.array([len(f) - n for f, n in zip(found, n_strict)], pa.int32()),
        }

    return count


def judge_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = (),
    url: str = "url",
    keep: Sequence[str] | None = None,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = 2,
    stems: Sequence[str] = STRICT_STEMS,
    vague: Sequence[str] = VAGUE_TERMS,
) -> DataFrame:
    """One row per page: ``doc`` (its columns), host, path, n_strict, n_soft, rule, verdict.

    The longest rule that fits a URL decides.  Without one, a URL is blocked
    on one strict term or stem, or ``min_soft`` different soft terms, else allowed.  A
    null URL, or one without ``://``, has an empty host and path, so no rule
    fits it; its terms still count.  Repeated pages are judged one by one.
    """
    keep = list(pages.columns if keep is None else keep)
    wanted = list(dict.fromkeys([*keep, url]))
    fields = [T.StructField("n_strict", T.IntegerType()), T.StructField("n_soft", T.IntegerType())]
    counted = map_texts(pages, url, wanted, lambda: term_counter(strict, soft, stems, vague), fields)
    parts = counted.withColumns({"host": url_host(F.col(f"doc.`{url}`")), "path": url_path(F.col(f"doc.`{url}`"))})
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("n_strict") >= 1) | (F.col("n_soft") >= min_soft), "block").otherwise("allow")
    return found.select(
        F.struct(*[F.col(f"doc.`{c}`") for c in keep]).alias("doc"), "host", "path", "n_strict", "n_soft",
        F.col("found.name").alias("rule"), F.coalesce("found.verdict", by_terms).alias("verdict"),
    )
