"""URL filter: rules by host and path, carried over to other addresses of the same page.

Redirects, canonical links and spellings of one address connect URLs. Where no
rule fits a URL itself, it is judged by the rules that fit the addresses it is
connected with, and an allowed one among them outweighs blocked ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """The path with its `.` and `..` segments followed."""
    def follow(done: Column, part: Column) -> Column:
        parent = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))  # the first part is the root
        return F.when(part == "..", parent).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(path, "/")
    followed = F.aggregate(F.slice(parts, 2, F.size(parts)), F.slice(parts, 1, 1), follow)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(followed, "/")).otherwise(path)


def address(url: Column) -> Column:
    """The URL without its scheme, fragment, dot segments and closing slash: spellings of one page share it.

    Null for a URL without `://`.
    """
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    whole = F.concat(host(url), F.regexp_replace(without_dots(path(url)), "/+$", ""), query)
    return F.when(F.instr(url, "://") > 0, whole)


def resolve(base: Column, link: Column) -> Column:
    """The URL that `link` means on a page at `base`; null for links such as `mailto:`."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.regexp_extract(path(base), r"(?s)^(.*)/", 1), F.lit("/"))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path(base), link))
            .when((link == "") | link.startswith("#"), base)
            .otherwise(F.concat(site, folder, link)))


def unescape(link: Column) -> Column:
    """The link with HTML character references of ASCII punctuation decoded, `&` last."""
    names = {'"': "quot|", "'": "apos|", "<": "lt|", ">": "gt|", "&": "amp|"}
    for c in "\"'<>#%+,-./:;=?_~&":
        link = F.regexp_replace(link, f"(?i)&({names.get(c, '')}#0*{ord(c)}|#x0*{ord(c):x});", c)
    return link


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """a, b: addresses that a page's redirects and canonical links connect.

    Relative links are completed from the page's URL, or from the base that the page names.
    """
    # Decoded within the array, so that filters on the addresses don't repeat the work.
    targets = F.transform(F.concat(*(F.regexp_extract_all(html, F.lit(p), F.lit(1)) for p in (_CANONICAL, _REFRESH))), unescape)
    found = pages.select(F.col(url).alias("from"), F.regexp_extract(html, _BASE, 1).alias("base"),
                         F.explode(targets).alias("to"))
    base = F.coalesce(resolve(F.col("from"), F.col("base")), "from")
    full = found.withColumn("base", base).select("from", resolve(F.col("base"), F.col("to")).alias("to"))
    return full.select(address(F.col("from")).alias("a"), address(F.col("to")).alias("b")).dropna()


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    Every rule becomes an expression, so this is for lists of up to some hundred.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                       F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html",
               keep: list[str] | None = None) -> DataFrame:
    """Append host, path, rule and verdict (`allow` or `block`).

    A URL that no rule fits is blocked if a connected address is blocked and
    none is allowed; otherwise it is allowed. Null URLs and those without
    `://` have an empty host and path. Columns already named like a new one
    are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() not in new]
    judged = (pages.select(*kept, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                           address(F.col(url)).alias("_address"))
              .withColumn("_own", fitting_rule(F.col("host"), F.col("path"), rules)))
    groups = connected_components(page_links(pages, url, html))
    # A link's target need not be a page itself; the rules apply to it all the same.
    at = F.concat(F.lit("x://"), "node")
    ruled = groups.withColumn("own", fitting_rule(host(at), F.concat(path(at), F.lit("/")), rules))
    by_group = ruled.groupBy("component").agg(
        F.bool_or(F.col("own.verdict") == "allow").alias("allowed"),
        F.bool_or(F.col("own.verdict") == "block").alias("blocked"))
    aliases = groups.join(by_group, "component").select(
        F.col("node").alias("_node"),
        F.when(F.col("blocked") & ~F.coalesce("allowed", F.lit(False)), "block").otherwise("allow").alias("_carried"))
    return (judged.join(aliases, F.col("_address") == F.col("_node"), "left")
            .select(*kept, "host", "path", F.col("_own.rule").alias("rule"),
                    F.coalesce("_own.verdict", "_carried", F.lit("allow")).alias("verdict")))
