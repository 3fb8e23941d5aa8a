"""Reading stored HTML pages: links, dates, marked-up items and embedded JSON."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

# Elements without content, which have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Attributes that hold the value of a marked-up property, before its text.
VALUES = ("content", "datetime", "href", "src", "value")
DATES = {"article:published_time", "date", "datepublished", "dc.date"}

PAGE = ("title string, heading string, paragraphs int, dates array<string>, links array<struct<href: string, text: string>>, "
        "items array<map<string, string>>, data array<string>")

# What is read of products in embedded JSON; a single one reads as a list of one.
PRODUCTS = "array<struct<`@type`: string, name: string, datePublished: string, offers: struct<price: string, priceCurrency: string>>>"


class Page(HTMLParser):
    """Follows the open elements of a page and gathers the text inside those of interest.

    An end tag closes all that was left open inside its element; one without a start is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title = self.heading = None
        self.paragraphs, self.dates, self.links, self.items, self.data = 0, [], [], [], []
        self.stack, self.open, self.gathering, self.scopes = [], Counter(), [], []
        self.feed(html)
        self.close()
        while self.stack:
            self.end()

    def handle_starttag(self, tag, attrs):
        attrs = {name: value or "" for name, value in attrs}
        if tag in ("a", "p") and self.open[tag]:
            self.handle_endtag(tag)  # neither lies inside another of its kind
        self.paragraphs += tag == "p"
        name = attrs.get("itemprop")
        value = next((attrs[v] for v in VALUES if v in attrs), None)
        if tag == "time" and "datetime" in attrs:
            self.dates.append(attrs["datetime"])
        if tag == "meta" and (attrs.get("property") or attrs.get("name") or name or "").lower() in DATES:
            self.dates.append(attrs.get("content", ""))
        if name and self.scopes and value is not None:
            self.scopes[-1].setdefault(name, value)
        if tag in VOID:
            return
        wanted = (tag == "a" and "href" in attrs or tag == "title" and self.title is None or tag == "h1" and self.heading is None
                  or tag == "script" and "json" in attrs.get("type", "") or name and value is None and "itemscope" not in attrs)
        text = [] if wanted else None
        if wanted:
            self.gathering.append(text)
        if "itemscope" in attrs:
            outer = self.scopes[-1] if self.scopes and name else None
            # what an item says of a part of itself, such as an offer, counts as said of the item
            self.scopes.append(outer if outer is not None else {"type": attrs.get("itemtype", "").rsplit("/", 1)[-1]})
            if outer is None:
                self.items.append(self.scopes[-1])
        self.stack.append((tag, attrs, text, "itemscope" in attrs))
        self.open[tag] += 1

    def handle_data(self, data):
        if self.stack and self.stack[-1][0] in ("script", "style"):
            if self.stack[-1][2] is not None:
                self.stack[-1][2].append(data)
            return
        for text in self.gathering:
            text.append(data)

    def handle_endtag(self, tag):
        if self.open[tag]:
            while self.end() != tag:
                pass

    def end(self) -> str:
        """Close the innermost element."""
        tag, attrs, text, scope = self.stack.pop()
        self.open[tag] -= 1
        if scope:
            self.scopes.pop()
        if text is not None:
            self.gathering = [other for other in self.gathering if other is not text]
            found = " ".join("".join(text).split())
            if tag == "script":
                self.data.append("".join(text))
            elif tag == "a" and "href" in attrs:
                self.links.append((attrs["href"], found))
            elif tag == "title":
                self.title = found
            elif tag == "h1" and self.heading is None:
                self.heading = found
            if attrs.get("itemprop") and self.scopes:
                self.scopes[-1].setdefault(attrs["itemprop"], found)
        return tag


def read_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each page and what its ``html`` holds (the columns of ``PAGE``)."""
    ship_package(pages.sparkSession)
    names = ["title", "heading", "paragraphs", "dates", "links", "items", "data"]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            read = [Page(html or "") for html in frame["html"]]
            yield frame[keep].assign(**{name: [getattr(page, name) for page in read] for name in names})

    kept = ", ".join(f"`{name}` {kind}" for name, kind in pages.select(keep).dtypes)
    return pages.select(*keep, "html").mapInPandas(parse, f"{kept}, {PAGE}")


def products(data: str = "data", items: str = "items"):
    """Products of a page, from embedded JSON and marked-up elements: name, price and currency."""
    plain = F.flatten(F.transform(data, lambda text: F.coalesce(F.from_json(text, PRODUCTS), F.array().cast(PRODUCTS))))
    graph = F.flatten(F.transform(data, lambda text: F.coalesce(F.from_json(text, f"struct<`@graph`: {PRODUCTS}>")["@graph"], F.array().cast(PRODUCTS))))
    product = lambda name, price, currency: F.struct(name.alias("name"), price.try_cast("double").alias("price"), currency.alias("currency"))
    in_json = F.transform(F.filter(F.concat(plain, graph), lambda p: p["@type"] == "Product"),
                          lambda p: product(p["name"], p["offers"]["price"], p["offers"]["priceCurrency"]))
    marked = F.transform(F.filter(items, lambda i: i["type"] == "Product"), lambda i: product(i["name"], i["price"], i["priceCurrency"]))
    return F.concat(in_json, marked)
