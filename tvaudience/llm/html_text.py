"""Main text of web pages, found with a tree of each site's styles.

A page's markup says what some branches are: an ``article`` holds the text,
``nav`` or ``class="ad"`` does not.  Everything else is judged by the site.  The
pages of a host are merged into one style tree whose nodes are paths of tags and
classes.  Copies and later versions of a page say nothing about the template, so
each page is merged once.  A node whose presentation and content are the same on most pages
belongs to the template: the entropy of what it holds across pages is low, and so
is its importance.  A branch is as important as the most important node in it.
Whole branches of low importance are removed from every page, with what only few
pages have there, such as the menu item of the page itself.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvaudience.session import materialize

#: Importance that a node has for want of evidence, divided by its pages: few equal pages may be chance.
DOUBT = 0.6
#: Least importance of a branch outside, and inside, an article.
KEEP_OUTSIDE, KEEP_INSIDE = 0.4, 0.1
#: An article is a teaser if the text outside articles is longer by more than this factor.
TEASER = 4
#: Share of a branch's text that may stand on nodes of too few pages to be judged, for the branch to go as a whole.
RARE_SHARE = 0.1
#: Share of a node's importance that its presentation has; its content has the rest.
PRESENTATION_SHARE = 0.2

_UNSEEN = "script|style|noscript|template|textarea|title|iframe|svg|annotation|annotation-xml|select|object|button"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*?/>"
    rf"|<({_UNSEEN})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Start tags that end an open element of the same group.
_ENDS_OPEN = {t: frozenset({"p"}) for t in _BLOCK} | {"li": frozenset({"li", "p"}), "tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"})}
_ENDS_OPEN |= {"th": _ENDS_OPEN["td"], "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"})}
_ARTICLE = frozenset({"article", "main"})
_NEVER = frozenset("head nav footer aside menu dialog".split())
#: Elements that a name never hides.
_WHOLE = frozenset({"html", "body"}) | _ARTICLE
#: Words in a class, id or role that name menus, notices, adverts and reader comments.
_NAMES = frozenset(
    "ads advert adverts advertisement sponsor sponsored menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead "
    "cookie cookies comments disqus newsletter pagination pager complementary contentinfo".split()
)
#: Words that do so only in names without a word of another kind: ``search-box``, not ``search-for-life``.
_VAGUE = frozenset(
    "ad promo promotion banner consent notice popup modal subscribe signup login search comment related recommended share sharing "
    "social widget skip".split()
)
_PAGE_NAMES = frozenset({"header", "topbar", "toolbar"})
#: Words for parts of any page.
_ANYWHERE = frozenset(
    "area article bar block body bottom box button buttons col column container content entry fixed form global group header heading icon "
    "icons id inner item items js left link links list main message mobile outer page panel post posts primary region right row secondary "
    "section single site slot small sticky title top topbar unit us wp wrap wrapper".split()
)
#: Words that make a name tell of the layout instead: ``has-sidebar``, or one of each as in ``content-sidebar-wrap``.
_LAYOUT = frozenset("has no not with without layout".split())
_TEXT_PART, _AROUND = frozenset("content main page site".split()), frozenset("wrap wrapper container inner".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named_aside(names: list[tuple[str, set[str]]], inside: bool) -> bool:
    """Whether one of an element's names says that it holds something else than the text.

    ``names`` has the attribute and the words of each name.  An id in an article is
    often made from a heading, so it counts only if all its words are names of page parts.
    """
    clear = _NAMES if inside else _NAMES | _PAGE_NAMES
    for attribute, words in names:
        if words & _LAYOUT or (words & _TEXT_PART and words & _AROUND):
            continue
        plain = not words - _NAMES - _VAGUE - _ANYWHERE
        if words & clear and (plain or not inside or attribute != "id") or plain and words & _VAGUE:
            return True
    return False


def _around_text(blocks: list[tuple[str, str, bool, frozenset]], marks: list[tuple[str, frozenset]]) -> frozenset:
    """The elements set aside by name that hold the page's text after all.

    ``marks`` are the ``main`` and ``article`` elements; they and ``blocks`` end with the set-aside elements around them.
    """
    if not marks:
        return frozenset() if any(not aside for *_, aside in blocks) else frozenset().union(*(aside for *_, aside in blocks))
    around = frozenset().union(*(aside for tag, aside in marks if tag == "main"))
    articles = [aside - around for tag, aside in marks if tag == "article"]
    if articles and all(articles):
        # Reader comments and teasers may be articles too: beside other text, the longer one is the page's.
        shared = frozenset.intersection(*articles) or frozenset().union(*articles)
        length = lambda open_: sum(len(text) for _, text, inside, aside in blocks if inside and aside <= open_)
        if length(around | shared) > 2 * length(around):
            around |= shared
    return around


def page_blocks(source: str | None) -> list[tuple[str, str, bool]]:
    """``(path, text, in_article)`` of each text block that the markup does not rule out, in page order.

    Forms and elements named as something else than text are left out, unless they hold the page's text.
    """
    source, blocks, words = source or "", [], []
    # tag, path, in article, hidden, numbers of the elements around that are set aside
    stack: list[tuple[str, str, bool, bool, frozenset]] = [("", "", False, False, frozenset())]
    marks: list[tuple[str, frozenset]] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        _, path, inside, hidden, aside = stack[-1]
        if text and not hidden:
            blocks.append((path, text, inside, aside))

    at = 0
    for token in _TOKEN.finditer(source):
        if token.start() > at:
            words.append(source[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            end_block()
        elif tag in ("br", "td", "th"):
            words.append(" ")
        if token[2] or token[5]:
            if any(tag == open_[0] for open_ in stack):
                while stack[-1][0] != tag:
                    stack.pop()
                stack.pop()
            continue
        while len(stack) > 1 and stack[-1][0] in _ENDS_OPEN.get(tag, ()):
            stack.pop()
        if tag in _VOID:
            continue
        _, path, inside, hidden, aside = stack[-1]
        if tag in _BLOCK:
            named = [(kind.lower(), v.strip("\"'")) for kind, v in _ATTRIBUTE.findall(token[4] or token[7] or "")]
            names = [(kind, {w.lower() for w in _NAME_WORD.findall(name)}) for kind, v in named for name in v.split()]
            path = f"{path}>{tag}{'.'.join(['', *sorted(set().union(*(words for _, words in names)))])}"
            hidden = hidden or tag in _NEVER
            if tag not in _WHOLE and (tag == "form" or (tag == "header" and not inside) or _named_aside(names, inside)):
                aside |= {at}
            if tag in _ARTICLE and not hidden:
                marks.append((tag, aside))
            inside = inside or tag in _ARTICLE
        stack.append((tag, path, inside, hidden, aside))
    words.append(source[at:])
    end_block()
    around = _around_text(blocks, marks)
    shown = [(path, text, inside) for path, text, inside, aside in blocks if aside <= around]
    if not shown:  # whatever the names say, the page's text is somewhere
        shown = [(path, text, inside) for path, text, inside, _ in blocks]
    # A teaser may be an article too, beside a story that is none.
    length = {part: sum(len(text) for _, text, inside in shown if inside == part) for part in (True, False)}
    story_outside = length[False] > TEASER * length[True]
    return [b for b in shown if b[2] != story_outside]


def branches(path: Column) -> Column:
    """The paths of a node and of all elements around it."""
    steps = F.split(path, ">")
    return F.transform(F.sequence(F.lit(2), F.greatest(F.size(steps), F.lit(2))), lambda n: F.array_join(F.slice(steps, 1, n), ">"))


def template_branches(pages: DataFrame) -> DataFrame:
    """``(host, branch)`` of the branches that hold nothing but the template of their site.

    ``pages`` has one row for each distinct page: host, and ``nodes`` with path, in_article, the
    number of ``chars``, a number ``presentation`` for how the node looks and hashes ``contents`` of the
    different texts it holds.  Nodes are judged if they are on at least half of the site's pages, be
    it small or large.  A site of one page has no such branches, as nothing tells its template from its text.
    """
    key = ["host", "path", "in_article"]
    nodes = pages.select("host", F.inline("nodes"))
    sites = pages.groupBy("host").agg(F.count(F.lit(1)).alias("site_pages")).where("site_pages > 1")
    counts = nodes.groupBy(key).agg(F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars")).join(sites, "host")

    # How far the looks and the texts of a node are shared by its pages: 0 if all differ, log(pages) if all are
    # the same; the entropy's counterpart.  A text counts wherever the site has it, as menus mark the page's own item.
    looks = nodes.groupBy(*key, "presentation").agg(F.count(F.lit(1)).alias("n"))
    looks = looks.groupBy(key).agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("presentation"))
    on_site = pages.select("host", F.explode(F.array_distinct(F.flatten("nodes.contents"))).alias("text"))
    on_site = on_site.groupBy("host", "text").agg(F.count(F.lit(1)).alias("text_pages"))
    texts = nodes.select(*key, F.explode("contents").alias("text")).groupBy(*key, "text").agg(F.count(F.lit(1)).alias("n"))
    texts = texts.join(on_site, ["host", "text"]).groupBy(key).agg((F.sum(F.col("n") * F.log("text_pages")) / F.sum("n")).alias("content"))
    merged = counts.join(looks, key).join(texts, key)
    of = lambda value: F.greatest(F.lit(0), 1 - F.col(value) / F.log("pages"))
    importance = PRESENTATION_SHARE * of("presentation") + (1 - PRESENTATION_SHARE) * of("content")
    importance += (1 - importance) * DOUBT / F.col("pages")
    judged = (F.col("pages") > 1) & (2 * F.col("pages") >= F.col("site_pages"))
    low = F.when(judged, importance < F.when(F.col("in_article"), KEEP_INSIDE).otherwise(KEEP_OUTSIDE))
    inside = merged.select("host", F.explode(branches(F.col("path"))).alias("branch"), low.alias("low"), "chars")
    judged_branches = inside.groupBy("host", "branch").agg(
        F.bool_and("low").alias("low"), F.sum(F.when(F.col("low").isNull(), F.col("chars")).otherwise(0)).alias("rare"), F.sum("chars").alias("chars")
    )
    return judged_branches.where(F.col("low") & (F.col("rare") <= RARE_SHARE * F.col("chars"))).select("host", "branch")


def _distinct_pages(parsed: DataFrame) -> DataFrame:
    """``(host, nodes)`` of each page of a host, once for each url and once for each content.

    ``parsed`` has the columns host, url and blocks; ``nodes`` are as in ``template_branches``.
    """

    def node(key: Column) -> Column:
        texts = F.filter("blocks", lambda b: b["path"] == key["path"])["text"]
        return F.struct(
            key["path"].alias("path"), key["in_article"].alias("in_article"), F.size(texts).alias("presentation"), F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t))).alias("contents"),
            F.length(F.array_join(texts, "")).alias("chars"),
        )

    keys = F.array_distinct(F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), b["in_article"].alias("in_article"))))
    found = parsed.where(F.size("blocks") > 0).select("host", "url", F.xxhash64("blocks").alias("page"), F.transform(keys, node).alias("nodes"))
    address = F.coalesce("url", F.col("page").cast("string"))
    versions = found.groupBy("host", address.alias("address")).agg(F.min("page").alias("page"), F.min_by("nodes", "page").alias("nodes"))
    return versions.groupBy("host", "page").agg(F.first("nodes").alias("nodes")).select("host", "nodes")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url, ``text`` and ``n_chars``.

    ``text`` joins the blocks of the article by blank lines.  Null and empty
    pages have an empty text.  Pages without a host form a site of their own.
    Repeated rows come back as often as they occur.
    """

    @F.pandas_udf("array<struct<path: string, text: string, in_article: boolean>>")
    def parse(sources: pd.Series) -> pd.Series:
        return sources.map(lambda s: [{"path": p, "text": t, "in_article": i} for p, t, i in page_blocks(s)], na_action=None)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), parse(F.col(html_col)).alias("blocks"))
    parsed = materialize(pages.sparkSession, parsed, "page_blocks")
    noise = materialize(pages.sparkSession, template_branches(_distinct_pages(parsed)), "template_branches")
    by_host = noise.groupBy("host").agg(F.collect_set("branch").alias("noise"))
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap("noise", branches(b["path"])), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    found = parsed.join(by_host, "host", "left").select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
