"""Known licence texts, found by the digest of their canonical form.

Two texts have one canonical form if they differ only in case, punctuation, spacing,
line breaks, titles, copyright statements, named holders or equivalent spellings. A
document is compared whole; since many carry a licence as one line of notice, each of
its lines is compared whole as well.

A copy may begin with titles and copyright statements, wrapped in any way. What is left
out there ends where a known text opens, so words of the licence itself never count as
a statement. A text in which no known text opens is passed over without a digest.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import add_once

#: Licence texts by SPDX identifier, from where they open: titles and copyright lines before that are left out.
LICENCE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted((files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
}

#: Short notices that stand for a licence.
LICENCE_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0."],
}

#: Words that licence texts use for one another, hyphens removed; the right one counts.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "asis": "as is",
    "authorisation": "authorization",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "sublicence": "sublicense",
}


#: Words by which a known text is found in another one.
OPENING_WORDS = 4

_LICENCE_NAME = (
    "(?:mit|expat|x11|isc|zlib|zlib libpng|0bsd|(?:simplified |new |modified |revised |original )?bsd"
    "|(?:bsd )?(?:[023] ?|zero |two |three )clause(?: bsd)?|apache|artistic|boost software|mozilla public"
    "|gnu (?:affero |lesser |library )?general public|gnu free documentation)"
)
_DATE = r"(?: (?:\d{1,2} )?[a-z]{3,9}(?: \d{1,2}th)? \d{4})?"
#: Titles in canonical form, with the version, date and address that may follow.
_TITLES = (
    rf"(?:(?:the )?(?:{_LICENCE_NAME} )?license(?: {_LICENCE_NAME})?(?: v(?:ersion)? ?\d(?: \d)?)?{_DATE}"
    r"(?: http www apache org licenses)?|creative commons legal code|cc0 1 0 universal|preamble|all rights reserved)"
)
#: After a text has opened, a statement is a paragraph of its own, or the last line.
_STATEMENT = (
    r"\n *\n *(?:copyright (?:c|\d{4}|year|yyyy)|c \d{4}) [^\n]*(?:\n *[^\s][^\n]*)*(?=\n *\n|\s*\z)"
    r"|\n *(?:copyright (?:c|\d{4})|c \d{4}) [^\n]*\s*\z"
)

#: Advice after the terms on how to use a licence; copies fill it in or leave it out.
_ADVICE = [
    r"(?: end of terms and conditions)?(?: appendix how to apply the apache license to your work .{1,900}?)?"
    r"(?: copyright .{1,200}?)? licensed under the apache license version 2 0 the license .{1,700}? limitations under the license(?= )",
    r"(?: end of terms and conditions)?(?: appendix)? how to apply these terms to your new (?:programs|libraries) .{1,4000}?"
    r"(?: that s all there is to it| public license instead of this license(?: but first please read http www gnu org (?:licenses|philosophy) why ?not ?lgpl html)?)(?= )",
    r" addendum how to use this license for your documents .{1,3000}? to permit their use in free software(?= )",
    r" end of terms and conditions(?= $)",
]
#: Places where a copy names its own holder.
_HOLDERS = {
    r" neither the names? of .{1,150}? nor the names of (?:its|any|the|their)(?: other)? contributors may ": " neither the name of the holder nor the names of its contributors may ",
    r" this software is provided by .{1,150}? as is and any express ": " this software is provided by the holder as is and any express ",
    r" in no event shall .{1,150}? be liable for any direct ": " in no event shall the holder be liable for any direct ",
    r" is provided as is and .{1,150}? disclaims? all warranties ": " is provided as is and the holder disclaims all warranties ",
    r" in no event shall .{1,150}? be liable for any special ": " in no event shall the holder be liable for any special ",
}


def canonical(text: Column) -> Column:
    """Lower-case words between single spaces, equivalent words made equal, line breaks kept; null stays null."""
    text = F.replace(F.replace(F.lower(text), F.lit("-"), F.lit("")), F.lit("©"), F.lit(" c "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for written, counted in EQUIVALENT_WORDS.items():
        text = F.replace(text, F.lit(f" {written} "), F.lit(f" {counted} "))
    return text


def _flowing(form: Column) -> Column:
    return F.trim(F.regexp_replace(form, r"\s+", " "))


def _body(form: Column) -> Column:
    """What counts of the canonical form of a text that has opened, without spaces and line breaks."""
    text = F.concat(F.lit(" "), _flowing(F.regexp_replace(form, _STATEMENT, " ")), F.lit(" "))
    for advice in _ADVICE:
        text = F.regexp_replace(text, advice, "")
    for written, counted in _HOLDERS.items():
        text = F.regexp_replace(text, written, counted)
    # A hyphen at the end of a line parts a word or joins two.
    return F.replace(text, F.lit(" "), F.lit(""))


def _digest(form: Column, openings: str) -> Column:
    """The digest of a form from where a known text opens; null if more than titles and statements stands before."""
    head = F.element_at(F.split(form, openings, 2), 1)
    # A statement goes on to the end of its paragraph: names and addresses wrap as well.
    titles = _flowing(F.regexp_replace(F.concat(head, F.lit(" ")), r" (?:copyright|c \d{4}) [^\n]*(?:\n *[^\s][^\n]*)*", " "))
    body = F.substring(form, F.length(head) + 1, F.length(form))
    return F.when(form.rlike(openings) & titles.rlike(f"^(?:{_TITLES}(?: |$))*$"), F.sha2(_body(body), 256))


def known_licences(spark, texts: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Digests of known texts: licence, opening, digest. One row per digest.

    Texts begin after their titles and copyright statements.
    """
    texts = LICENCE_TEXTS if texts is None else texts
    notices = LICENCE_NOTICES if notices is None else notices
    rows = [*texts.items(), *((name, line) for name, lines in notices.items() for line in lines)]
    # Many copies have bullets in place of the numbers of a list.
    rows += [(name, bare) for name, text in texts.items() if (bare := re.sub(r"(?m)^\s*\d\. ", "", text)) != text]
    form = F.col("form")
    table = (
        add_once(spark.createDataFrame(rows, "licence string, text string").coalesce(1), {"form": canonical(F.col("text"))})
        .select("licence", F.substring_index(_flowing(form), " ", OPENING_WORDS).alias("opening"), F.sha2(_body(form), 256).alias("digest"))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"), F.min("opening").alias("opening"))
    )
    return spark.createDataFrame(table.collect(), table.schema)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where a whole text or a whole line of it is a known licence text.

    Returns doc_id, line (null: the whole text; else from 1), licence, digest, in one
    pass without a shuffle: ``known`` is a fixed table of a few rows per licence.
    Null and empty texts have no licence; repeated rows are repeated in the result.
    """
    first = sorted({row.opening for row in known.select("opening").distinct().collect()})
    if not first:
        first = ["(?!)"]
    openings = rf"(?<= )(?:{'|'.join(words.replace(' ', r'\s+') for words in first)})(?=\s)"
    lines = F.split("form", "\n")
    numbered = F.transform(lines, lambda x, i: F.struct((i + 1).alias("line"), x.alias("form")))
    units = F.concat(
        F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("form").alias("form"))),
        F.when(F.size(lines) > 1, F.filter(numbered, lambda unit: unit["form"].rlike(openings))).otherwise(
            F.array().cast("array<struct<line:int,form:string>>")
        ),
    )
    return (
        add_once(docs.where("text is not null").select("doc_id", "text"), {"form": canonical(F.col("text"))})
        .where(F.col("form").rlike(openings))
        .select("doc_id", F.explode(units).alias("unit"))
        .select("doc_id", "unit.line", F.explode(F.array(_digest(F.col("unit.form"), openings))).alias("digest"))
        .join(F.broadcast(known), "digest")
        .select("doc_id", "line", "licence", "digest")
    )
