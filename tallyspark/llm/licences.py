"""Find which licence each file of a source tree is under.

Each stretch of a notice line is compared with known wordings of its length, by
the cosine of their weighted sets of words. Versions and words such as "lesser"
tell near licences apart, so these have to be the same. An SPDX header names its licence
itself. A notice in a file holds for that file. A licence file holds for its
directory and all below it, unless a nearer directory has one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known wordings of notices: licence identifier and text.
NOTICES = [
    ("AGPL-3.0", "Released under the GNU Affero General Public License v3.0"),
    ("AGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("Apache-1.1", "Released under the Apache License 1.1"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Released under the Apache License 2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "Released under the GNU General Public License v2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("GPL-3.0", "Released under the GNU General Public License v3.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "Released under the GNU Lesser General Public License v2.1"),
    ("LGPL-2.1", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version."),
    ("LGPL-3.0", "Released under the GNU Lesser General Public License v3.0"),
    ("LGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "Released under the Mozilla Public License 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_NOTICE_LINE = r"(?i)licen[sc]e|SPDX|redistribut|permission (is hereby|to use)"
# Words that tell licences of one family apart, and versions.
_TELLING = r"^(affero|lesser|library|(by-|attribution-)*(sa|sharealike|nc|noncommercial|nd|noderivatives)(-.*)?|\d-clause|\d(\.\d+)?)$"
# An identifier, or several joined as in ``(MIT OR Apache-2.0)``.
_SPDX = r"(?i:SPDX-License-Identifier):\s*(\(*[\w.:+-]*\w\+?\)*(?:\s+(?i:AND|OR|WITH)\s+\(*[\w.:+-]*\w\+?\)*)*)"
_LICENCE_FILE = r"(?i)(^|/)([^/]*\.)?(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def terms(text: Column) -> Column:
    """Lower-case words and numbers; ``by-nc`` stays whole, and ``v2.0`` is ``2``."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)
    return F.transform(words, lambda t: F.regexp_replace(t, r"^v?(\d)(\.0|(\.\d))?$", "$1$3"))


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, x: total + x.w)


def match_notices(notices: DataFrame, known: DataFrame, least: float = 0.6) -> DataFrame:
    """The best known licence of each distinct ``notice``: ``notice, licence, similarity``.

    ``known`` has ``licence, text`` and is small. A word weighs less the more
    known wordings have it; words that none has weigh most. So a notice's
    similarity depends neither on the other notices nor on the text around it.
    Similarities below ``least`` do not count; ties go to the licence that is
    first by name. Telling words have to be the wording's, and a stretch after
    "not" does not count. An SPDX header gives what it names, known or not, with
    similarity 1; ``GPL-3.0-only`` and ``GPL-3.0-or-later`` are ``GPL-3.0``.
    """
    lines = notices.select("notice", F.regexp_extract("notice", _SPDX, 1).alias("header")).distinct()
    headed = lines.filter("header <> ''").select("notice", F.regexp_replace("header", r"(?i)-only\b|-or-later\b|\+", "").alias("licence"), F.lit(1.0).alias("similarity"))
    wordings = known.select("licence", terms(F.col("text")).alias("all")).filter(F.size("all") > 0).distinct()
    seen = wordings.select(F.explode(F.array_distinct("all")).alias("t")).groupBy("t").agg(F.count("*").alias("df"))
    # Squares of the weights, as the cosine adds up only these.
    weights = seen.agg(F.map_from_entries(F.collect_list(F.struct("t", F.pow(1 + F.log("df"), F.lit(-2.0))))).alias("weights"))

    def weighed(words: str) -> Column:
        tells = lambda t: F.when(t.rlike(_TELLING), t).alias("tells")
        return F.transform(words, lambda t: F.struct(t.alias("t"), F.coalesce(F.col("weights")[t], F.lit(1.0)).alias("w"), tells(t)))

    def telling(words: Column) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, lambda x: x.tells))))

    theirs = wordings.crossJoin(F.broadcast(weights)).select("licence", F.size("all").alias("n"), F.array_distinct(weighed("all")).alias("wording"))
    ours = lines.filter("header = ''").withColumn("all", terms(F.col("notice"))).crossJoin(F.broadcast(weights)).select("notice", weighed("all").alias("words"))
    # No stretch of a line is similar enough if the whole line lacks too much of the wording.
    there = F.filter("wording", lambda x: F.array_contains(F.col("words.t"), x.t))
    pairs = ours.join(F.broadcast(theirs), _total(there) >= least * least * _total(F.col("wording")) - 1e-9)

    def similarity(stretch: Column) -> Column:
        shared = F.filter(stretch, lambda x: F.array_contains(F.col("wording.t"), x.t))
        same = telling(stretch) == telling(F.col("wording"))
        return F.when(same, _total(shared) / F.sqrt(_total(stretch) * _total(F.col("wording")))).otherwise(0.0)

    def at_place(at: Column) -> Column:
        # The word before the stretch; an empty one stands before the first.
        denied = F.element_at(F.concat(F.array(F.lit("")), "words.t"), at) == "not"
        found = F.transform(F.array(F.array_distinct(F.slice("words", at, F.col("n")))), similarity)[0]
        return F.when(denied, 0.0).otherwise(found)

    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - F.col("n") + 1))
    near = pairs.select("notice", "licence", F.round(F.array_max(F.transform(starts, at_place)), 9).alias("similarity")).filter(F.col("similarity") >= least)
    best = near.groupBy("notice").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("m"))
    return best.select("notice", "m.licence", (-F.col("m.s")).alias("similarity")).unionByName(headed)


def scan_licences(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path, licence, basis, similarity, declared_in`` for every row of ``path, text``.

    Every line of the whole text is looked at. ``basis`` is ``notice`` for a
    file with a notice of its own, ``directory`` for one that takes the licence
    of the nearest directory with a licence file, and null for one with
    neither. A file with several notices goes by the most similar one, then by
    name. Null paths stand alone; null texts have no notice; repeated rows give repeated results.
    """
    lines = files.filter(F.col("text").rlike(_NOTICE_LINE)).select("path", F.explode(F.split("text", r"[\r\n]+")).alias("notice"))
    lines = lines.filter(F.col("notice").rlike(_NOTICE_LINE)).distinct()
    named = lines.join(match_notices(lines, known), "notice")
    own = named.filter("path is not null").groupBy("path").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("own"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    declared = own.filter(F.col("path").rlike(_LICENCE_FILE)).select(folder.alias("folder"), F.struct("own.s", "own.licence", "path").alias("d"))
    declared = declared.groupBy("folder").agg(F.min("d").alias("d"))
    places = files.select(folder.alias("at")).filter("at is not null").distinct()
    parts = F.split("at", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("folder")))
    nearest = places.select("at", F.inline(above)).join(declared, "folder").groupBy("at").agg(F.max_by("d", "depth").alias("nearest"))
    found = files.select("path", folder.alias("at")).join(own, "path", "left").join(nearest, "at", "left")
    mine, other = F.col("own").isNotNull(), F.col("nearest").isNotNull()
    return found.select(
        "path", F.coalesce("own.licence", "nearest.licence").alias("licence"), F.when(mine, "notice").when(other, "directory").alias("basis"),
        F.coalesce(-F.col("own.s"), -F.col("nearest.s")).alias("similarity"), F.when(mine, F.col("path")).otherwise(F.col("nearest.path")).alias("declared_in"),
    )


def known_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES, "licence string, text string")
