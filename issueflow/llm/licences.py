"""Find the licence of every file: its own notice, or that of the nearest directory above it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.tables import stored

# The notice that the GNU licences ask for, with its first paragraph alone.
GNU_TERMS = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
             "the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
GNU_HEADER = GNU_TERMS + (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                          "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
                          "You should have received a copy of the GNU {name} along with this program. If not, see https://www.gnu.org/licenses/")
GNU_NOTICE = "This work is licensed under the GNU {name}, version {version}"
GNU_TITLE = "GNU {name} Version {version}, {date}"
# SPDX identifier, name, version and date of each GNU licence.
GNU_LICENCES = (
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
)
# The conditions and the disclaimer of the BSD licences.
BSD_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                  "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_ENDORSEMENT = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                   "derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
                  "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
                  "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
                  "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
                  "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
                  "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
MIT_GRANT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
             '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
             "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
             "subject to the following conditions:")
MIT_REST = (" The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
            "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
            "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"
APACHE_HEADER = APACHE_NOTICE + (' (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the '
                                 "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                                 'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
                                 "KIND, either express or implied. See the License for the specific language governing permissions and limitations "
                                 "under the License.")
MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
MPL_HEADER = MPL_NOTICE + ". If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"
# Headers, titles and short licences in full, by SPDX identifier, with a word that tells the licence from its relatives.
TEMPLATES = (
    ("Apache-2.0", "2.0", APACHE_NOTICE),
    ("Apache-2.0", "2.0", APACHE_HEADER),
    ("Apache-2.0", "2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", None, BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", "endorse", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("CC-BY-4.0", "4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", None, "Released into the public domain under CC0 1.0"),
    ("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", None, MIT_GRANT),
    ("MIT", None, MIT_GRANT + MIT_REST),
    ("MPL-2.0", "2.0", MPL_NOTICE),
    ("MPL-2.0", "2.0", MPL_HEADER),
    ("MPL-2.0", "2.0", "Mozilla Public License Version 2.0"),
    *((licence, version, wording.format(name=name, version=version, date=date))
      for licence, name, version, date in GNU_LICENCES for wording in (GNU_TERMS, GNU_HEADER, GNU_NOTICE, GNU_TITLE)),
)
NOTICE = r"(?i)licen[cs]e|public\W+domain|cc0|permission\W+is\W+hereby|redistribution\W+and\W+use"
COMMENT = r"^\s*(?:/?\*|//|#|;|%|--|<!--)"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying)(?:\.[^/]*)?$"
MIN_COSINE = 0.75


def _terms(text: Column) -> Column:
    """Words, with version numbers and hyphened names whole; comment marks are none."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.\-][a-z0-9]+)*"), F.lit(0))


def _runs(text: Column, belongs: Callable[[Column], Column]) -> Column:
    """Adjacent lines that belong together, each run as one text."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.when(belongs(line), line).otherwise(""))
    return F.split(F.array_join(lines, "\n"), "\n\n+")


def _passages(path: Column, text: Column) -> Column:
    """What may be a notice: single lines, paragraphs, whole comments, and all of a licence file."""
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    found = F.concat(F.split(text, "\n"), _runs(text, lambda line: line.rlike("[A-Za-z0-9]")), _runs(text, lambda line: line.rlike(COMMENT)),
                     F.coalesce(whole, F.array().cast("array<string>")))
    return F.when(text.rlike(NOTICE), F.array_distinct(F.filter(found, lambda passage: passage.rlike(NOTICE))))


def _weights(counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """TF-IDF weights of each text, scaled to length 1."""
    weighted = counts.join(idf, "term").withColumn("weight", F.col("n") * F.col("idf"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def named_licences(passages: DataFrame) -> DataFrame:
    """The licence that each distinct ``passage`` names, by its digest: ``digest``, ``licence``, ``cosine``.

    Passages and templates are sparse TF-IDF vectors, weighed over all distinct
    passages.  The closest template decides if its cosine reaches ``MIN_COSINE``
    and the passage has the template's telling word, such as the version.
    """
    texts = stored(passages.select(F.md5("passage").alias("digest"), "passage").dropDuplicates(["digest"]), "passages")
    templates = passages.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)],
                                                      "template int, licence string, telling string, wording string")
    of_texts = texts.select("digest", F.explode(_terms(F.col("passage"))).alias("term")).groupBy("digest", "term").agg(F.count("*").alias("n"))
    of_templates = templates.select("template", F.explode(_terms(F.col("wording"))).alias("term")).groupBy("template", "term").agg(F.count("*").alias("n"))
    total = texts.count() + len(TEMPLATES)
    idf = of_texts.select("term").unionAll(of_templates.select("term")).groupBy("term").agg(F.log1p(total / F.count("*")).alias("idf"))
    # A few thousand words at most, fixed by the templates.
    wording = F.broadcast(_weights(of_templates, idf, "template").withColumnRenamed("weight", "other").join(templates.drop("wording"), "template"))
    cosines = (_weights(of_texts, idf, "digest").join(wording, "term").groupBy("digest", "template", "licence")
               .agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"),
                    F.bool_or(F.coalesce(F.col("term") == F.col("telling"), F.lit(True))).alias("told"))
               .where((F.col("cosine") >= MIN_COSINE) & F.col("told")))
    return cosines.groupBy("digest").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("digest", "best.licence", "best.cosine")


def licensed(files: DataFrame) -> DataFrame:
    """The licence of every file: ``doc_id``, ``path``, ``licence``, ``cosine`` and ``inherited_from``.

    ``files`` needs ``doc_id``, ``path`` and ``text``; other columns are ignored.  A
    file's own notice counts first, the closest to a template if it has several.
    Notices may wrap over lines and stand in comments.  Otherwise the file takes
    the licence of a ``LICENSE`` or ``COPYING`` file in the nearest directory above
    it, named in ``inherited_from``.  Files without either, and null texts or
    paths, have a null licence.  Every row gives one row, repeated ones too.
    """
    rows = files.select("doc_id", "path", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"),
                        _passages(F.col("path"), F.col("text")).alias("passages"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "files")
    passages = rows.select("row", F.explode("passages").alias("passage"))
    found = stored(named_licences(passages), "notices")
    own = (passages.select("row", F.md5("passage").alias("digest")).join(found, "digest").groupBy("row")
           .agg(F.max(F.struct("cosine", "licence")).alias("own")))
    rows = stored(rows.drop("passages").join(own, "row", "left"), "files")
    above = rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy("folder").agg(F.max("own").alias("above"))
    # Every distinct folder looks up all folders above it; a path has few.
    parts = F.split("folder", "/")
    folders = rows.where("own IS NULL AND folder IS NOT NULL").select("folder").distinct()
    ancestors = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("up")).where("up <> ''")
    nearest = (ancestors.join(above.withColumnRenamed("folder", "up"), "up").groupBy("folder")
               .agg(F.max(F.struct(F.length("up").alias("depth"), "up", "above")).alias("nearest")))
    nearest = stored(nearest, "folders")
    # The top folder is above all others, so its licence is one value for all rows instead of a key they share.
    top = above.where("folder = ''").agg(F.max("above").alias("top"))
    at_top = F.when(F.col("folder").isNotNull() & F.col("top").isNotNull(),
                    F.struct(F.lit(0).alias("depth"), F.lit("").alias("up"), F.col("top").alias("above")))
    joined = rows.join(nearest, "folder", "left").crossJoin(F.broadcast(top)).withColumn("nearest", F.coalesce("nearest", at_top))
    mine = F.col("own").isNotNull()
    return joined.select("doc_id", "path", F.coalesce("own.licence", "nearest.above.licence").alias("licence"),
                         F.coalesce("own.cosine", "nearest.above.cosine").alias("cosine"),
                         F.when(~mine, F.col("nearest.up")).alias("inherited_from"))
