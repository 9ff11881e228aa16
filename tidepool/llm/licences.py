"""Finding licence notices in documents.

A logistic regression over sparse word pairs names the licence family of a paragraph or
calls it unknown, above a confidence that is calibrated on fragments which name no
licence. A comparison with the templates of that family confirms every finding.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: Notices by which texts state their licence, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
UNKNOWN = "unknown"


def word_pairs(paragraph: str) -> Column:
    """Distinct pairs of neighbouring words in lower case, without punctuation."""
    words = F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
                                        lambda pair: F.concat_ws(" ", pair["a"], pair["b"])))


def find_licences(docs: DataFrame, least_overlap: float = 0.6, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, paragraph, family, confidence, overlap) for every paragraph that states a licence.

    Paragraphs are the lines of a text, counted from 0. ``overlap`` is the share of word
    pairs that paragraph and nearest template of the family have in common. Null and empty
    texts have none, and rows that repeat an id each report their own.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(family, notice) for family, some in TEMPLATES.items() for notice in some], "family string, notice string")
    known = notices.select("family", F.filter(word_pairs("notice"), lambda p: p.contains(" ")).alias("pairs"))
    known = [(r.family, r.pairs) for r in known.collect()]
    vocabulary = sorted({pair for _, pairs in known for pair in pairs})
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "pairs", "features", binary=True)

    # windows of a notice teach its family; pairs that several families share, or single ones, name none
    families = {pair: {family for family, pairs in known if pair in pairs} for pair in vocabulary}
    taught = [(family, pairs[at:at + size]) for family, pairs in known for size in {len(pairs), max(3, len(pairs) * 2 // 3)}
              for at in range(len(pairs) - size + 1)]
    taught += [(UNKNOWN, [pair]) for pair in vocabulary for _ in range(3)]
    taught += [(UNKNOWN, [pair for pair in pairs if len(families[pair]) > 1]) for _, pairs in known] + [(UNKNOWN, [])] * 20
    names = sorted(TEMPLATES) + [UNKNOWN]
    examples = spark.createDataFrame([(float(names.index(family)), pairs) for family, pairs in taught], "label double, pairs array<string>")
    model = LogisticRegression(maxIter=40, regParam=0.01, elasticNetParam=0.2).fit(vectors.transform(examples.coalesce(1)))
    chances = vector_to_array("probability")
    best = F.array_max(F.slice(chances, 1, len(names) - 1))
    fragments = model.transform(vectors.transform(examples.where(F.col("label") == len(names) - 1)))
    confident = fragments.select(F.percentile(best, F.lit(0.99))).first()[0]

    paragraphs = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    paragraphs = paragraphs.withColumn("all_pairs", word_pairs("line"))
    paragraphs = paragraphs.withColumn("pairs", F.array_intersect("all_pairs", F.array(*map(F.lit, vocabulary)))).where(F.size("pairs") > 1)
    scored = (model.transform(vectors.transform(paragraphs)).withColumn("confidence", best)
              .withColumn("family", F.element_at(F.array(*map(F.lit, names)), F.array_position(chances, F.col("confidence")).cast("int"))))
    nearest = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(F.col("pairs"), t)) / F.greatest(
        F.least(F.size(t), F.size("all_pairs") - 1), F.lit(1))))
    by_family = spark.createDataFrame([(family, [pairs for name, pairs in known if name == family]) for family in TEMPLATES],
                                      "family string, templates array<array<string>>")
    return (scored.where(F.col("confidence") > confident).join(F.broadcast(by_family), "family").withColumn("overlap", nearest)
            .where(F.col("overlap") >= least_overlap).select("doc_id", "paragraph", "family", "confidence", "overlap"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_table(spark, folder, "documents"))
