"""Licences of files, from notices in their text and from licence files in folders above them.

Short runs of words that may name a licence are compared with the names of well-known licences by
the cosine of their TF-IDF vectors, and whole texts with the full licence texts in ``license_texts``. A file
whose whole text is little more than a notice or a licence governs its folder: files without a
notice of their own take the licence of the nearest folder above them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrid.llm.text import let, stored, whole_text

# Words of notices that say nothing about which licence it is.
WORDING = (
    "license licensed licenses released distributed available provided governed subject use is under to into the terms and conditions "
    "of a an this that either or v version style source code file spdx-license-identifier"
).split()


def _gnu(short: str, kind: str, *versions: str) -> dict[str, list[str]]:
    title = f"GNU {kind} General Public License"
    return {
        f"{short}-{v}": [
            *(f"{short}-{v}{suffix}" for suffix in ("", "-only", "-or-later", "+")),
            *(f"{short}{n}" for n in (f" {v}", f"v{v}", f"v{v.removesuffix('.0')}")),
            *(f"{title} {n}" for n in (f"version {v.removesuffix('.0')}", f"v{v}", f"v{v.removesuffix('.0')}")),
            f"{title} as published by the Free Software Foundation, either version {v.removesuffix('.0')}",
        ]
        for v in versions
    }


def _creative_commons(short: str, title: str) -> dict[str, list[str]]:
    return {
        f"CC-{short}-{v}": [f"CC-{short}-{v}", f"CC {short} {v}", f"Creative Commons {title} {v}", f"Creative Commons {title} {v} International"]
        for v in ("2.0", "3.0", "4.0")
    }


# What notices call each licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache-2.0", "Apache 2.0", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": [
        "BSD-3-Clause", "BSD 3-Clause", "BSD", "BSD-style", "New BSD", "Modified BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0", "public domain CC0 1.0 Universal"],
    "ISC": ["ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"],
    "MIT": ["MIT", "MIT MIT", "MIT/X11", "Expat", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["MPL-2.0", "MPL 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense", "This is free and unencumbered software released into the public domain"],
    **_gnu("AGPL", "Affero", "3.0"),
    **_gnu("GPL", "", "2.0", "3.0"),
    **_gnu("LGPL", "Lesser", "2.1", "3.0"),
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
}
NOTICES = [(license, name) for license, names in NAMES.items() for name in names]
MENTION = r"(?i)licen[sc]e|SPDX|public domain|redistribution|permission (?:is|to)"
FIELD = r"license[^a-z0-9]{0,3}[:=]|@license"  # as in package files and comment tags
# Where a notice names its licence, with up to 20 words from there on; in lower case, words one space apart.
NAMED = (
    r"(?=(?<![^ ])(spdx-license-identifier [^ ]+|[^ ]+ licensed(?! [^ ]*under)"
    r"|(?:license=|under|governed by|subject to|public domain|free and unencumbered|permission (?:is|to)|redistribution and)(?: [^ ]+){1,20}))"
)
LICENSE_TEXT = r"(?i)licen[sc]e|public domain|redistribution|permission to use"  # each full text has one of these
LEAST_COSINE = 0.72  # one foreign word beside a one-word name gives 0.71
LEAST_TEXT_COSINE = 0.85  # leaves room for a title and small changes; other versions of a licence stay below
COMMON_WEIGHT = 0.5  # of words that all licence texts have; without it the few others decide alone
HOLDER = r"(?im)^.*copyright *(?:\(c\)|\x{a9}|[0-9]{4}).*$"  # names and years, which no template can hold
NOTICE_FILE_WORDS = 30  # a longer text is a work of its own, unless it is a licence's full text


@cache
def license_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    return {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^a-z0-9.+\-]+|\.(?=\s|$)"), "")


def _telling(terms: Column) -> Column:
    """The terms that tell licences apart, as one text."""
    return F.array_join(F.filter(terms, lambda term: ~term.isin(WORDING)), " ")


def _windows(text: Column) -> Column:
    """Short runs of words that may name a licence: from each ``NAMED`` place on, and lines with a mention."""
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(MENTION)), lambda line: _telling(_terms(line)))
    marked = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), FIELD, "license= ")
    even = F.regexp_replace(marked, r"[^a-z0-9.+=\-]+|\.(?=\s|$)", " ")
    even = F.regexp_replace(even, " {2,}", " ")
    starts = lambda terms: F.transform(F.sequence(F.lit(1), F.size(terms)), lambda n: _telling(F.slice(terms, F.lit(1), n)))
    named = F.flatten(F.transform(F.regexp_extract_all(even, F.lit(NAMED), F.lit(1)), lambda found: let(_terms(found), starts)))
    return F.when(text.rlike(MENTION), F.array_remove(F.array_union(lines, named), ""))


def match_notices(notices: DataFrame, keys: list[str], line: str, known: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE, common: float = 0.0) -> DataFrame:
    """Best licence and its cosine for each distinct ``keys`` whose line is near enough to a known notice.

    ``common`` is added to the weight of every word.
    """
    spark = notices.sparkSession
    templates = (
        spark.createDataFrame([(i, *pair) for i, pair in enumerate(known)], "template int, license string, notice string")
        .select("template", "license", F.explode(F.split(_telling(_terms(F.col("notice"))), " ")).alias("term"))
    )
    n_licenses = 1.0 + len({license for license, _ in known})
    counts = templates.groupBy("template", "license", "term").agg(F.count("*").alias("tf"))
    rarity = counts.groupBy("term").agg((F.log(F.lit(n_licenses) / F.count_distinct("license")) + common).alias("idf"))
    weights = counts.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    # The templates are constants, so their vectors are a small table by construction.
    vectors = F.broadcast(weights.join(norms, "template").select("term", "template", "license", (F.col("weight") / F.col("norm")).alias("share")))
    unknown = F.log(F.lit(n_licenses)) + common
    terms = notices.select(*keys, F.explode(F.split(_telling(_terms(F.col(line))), " ")).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))
    weighted = terms.join(F.broadcast(rarity), "term", "left").withColumn("value", F.col("n") * F.coalesce("idf", unknown))
    length = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    products = weighted.select(*keys, "term", "value").join(vectors, "term").groupBy(*keys, "template", "license").agg(F.sum(F.col("value") * F.col("share")).alias("dot"))
    scored = products.join(length, keys).select(*keys, F.struct((F.col("dot") / F.col("length")).alias("cosine"), "license").alias("best"))
    return scored.groupBy(*keys).agg(F.max("best").alias("best")).where(F.col("best.cosine") >= least).select(*keys, "best.license", "best.cosine")


def _folders(path: Column) -> Column:
    """The folders above a path, nearest first; the root is the empty string."""
    return let(
        F.split(path, "/"),
        lambda parts: F.transform(
            F.sequence(F.lit(1), F.size(parts)),
            lambda up: F.struct(up.alias("up"), F.array_join(F.slice(parts, 1, F.size(parts) - up), "/").alias("folder")),
        ),
    )


def scan_licenses(files: DataFrame, key: str, path: str = "path", text: str = "text") -> DataFrame:
    """(key, license, cosine, inherited_from) per distinct key.

    ``license`` is the file's own, or else that of the nearest folder with a licence file, named by
    ``inherited_from``; null if there is neither. Two licence files in a folder: the closer match
    counts, then the later name. Null and empty texts carry no notice; null paths inherit nothing.
    """
    short = F.size(F.array_remove(F.split(F.substring(whole_text(text), 1, 2000), r"\s+"), "")) <= NOTICE_FILE_WORDS
    read = stored(
        files.select(F.col(key).alias("_key"), F.col(path).alias("_path"), (short & (F.length(whole_text(text)) < 2000)).alias("_short"), _windows(whole_text(text)).alias("_lines")),
        "licence-lines",
    )
    notices = read.select("_key", F.explode("_lines").alias("_line")).distinct()
    # A licence's text may quote the notice of another licence, so the match of the whole text counts first.
    texts = (
        files.where(F.col(text).rlike(LICENSE_TEXT)).select(F.col(key).alias("_key"), F.regexp_replace(text, HOLDER, "").alias("_text"))
        .distinct().withColumn("_hash", F.xxhash64("_text"))
    )
    of_text = match_notices(texts, ["_key", "_hash"], "_text", list(license_texts().items()), LEAST_TEXT_COSINE, COMMON_WEIGHT)
    of_line = match_notices(notices.withColumn("_hash", F.xxhash64("_line")), ["_key", "_hash"], "_line")
    own = stored(
        of_text.withColumn("whole", F.lit(True)).unionByName(of_line.withColumn("whole", F.lit(False)))
        .groupBy("_key").agg(F.max(F.struct("whole", "cosine", "license")).alias("best"))
        .select("_key", F.col("best.whole").alias("whole"), F.struct("best.cosine", "best.license").alias("own")),
        "own-licences",
    )
    governing = (
        read.select("_key", "_path", "_short").join(own, "_key").where(F.col("_short") | F.col("whole"))
        .select(F.get(_folders(F.col("_path")), F.lit(0))["folder"].alias("folder"), "own")
        .groupBy("folder").agg(F.max("own").alias("of_folder"))
    )
    # Folders repeat over many files, so each distinct folder looks for its licence once.
    home = F.get(_folders(F.col("_path")), F.lit(0))["folder"]
    folders = read.select(home.alias("_home")).distinct().where(F.col("_home").isNotNull())
    nearest = (
        folders.select("_home", F.explode(_folders(F.concat("_home", F.lit("/file")))).alias("above")).select("_home", "above.*")
        .join(governing, "folder")
        .groupBy("_home").agg(F.min(F.struct("up", "folder", "of_folder")).alias("nearest"))
    )
    return (
        read.select("_key", home.alias("_home")).join(own, "_key", "left").join(nearest, "_home", "left")
        .groupBy("_key").agg(F.max("own").alias("own"), F.min("nearest").alias("nearest"))
        .select(
            F.col("_key").alias(key),
            F.coalesce("own.license", "nearest.of_folder.license").alias("license"),
            F.coalesce("own.cosine", "nearest.of_folder.cosine").alias("cosine"),
            F.when(F.col("own").isNull(), F.col("nearest.folder")).alias("inherited_from"),
        )
    )
