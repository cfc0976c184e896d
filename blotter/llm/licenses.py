"""Find documents whose entire text is a known licence.

Texts are brought to one form (case, punctuation, titles, copyright statements and
spellings that mean the same), and their digests are joined to those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
          "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
          "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
          "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
          "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
_BSD_3 = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission.")
_BSD_END = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
            "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
            "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
            "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
            "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Texts of short permissive licences, without title and copyright line, and the usual one-line notices.
LICENSES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
           "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
           "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
           "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
           "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
           "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
           "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
           "DEALINGS IN THE SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies. " + _AS_IS,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted. " + _AS_IS,
    "BSD-2-Clause": _BSD + _BSD_END,
    "BSD-3-Clause": _BSD + _BSD_3 + _BSD_END,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT (notice)": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: Digests of long licences' whole texts, one for each wording in use (with and without appendix, or with another address).
LONG_LICENSES = {
    "Apache-2.0": ("04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
                   "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40",
                   "824065d72ca31b7c727341396be4cf76f464b15d9bef680a3638007ce92a009f"),
    "Artistic-1.0": ("e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2",),
    "BSL-1.0": ("4242941f56cc0aaf7a416006734167273b17a074704308b941e02a99526671b6",),
    "CC0-1.0": ("cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",),
    "GFDL-1.2": ("94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60",),
    "GFDL-1.3": ("a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826",),
    "GPL-1.0": ("8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",),
    "GPL-2.0": ("efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
                "42a2063beecb82de51a227e52a22e4acf4fa0d052827262e6bb57835e02e10e9",
                "724c8299687866f11de217ce9f08e16805bc84b71e66d8c4ea1307d371e33a4f"),
    "GPL-3.0": ("eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
                "9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da"),
    "LGPL-2.0": ("61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
                 "0e3c184176a70698802350b8f697a92e908601a66f8f622e8d4c08c9e90e0a8f"),
    "LGPL-2.1": ("4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
                 "5db6a0cf025514ea4a904dd0c2731b3a48aec5259d5f1ec782685806040d7b6a"),
    "LGPL-3.0": ("aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",),
    "MPL-1.1": ("cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6",),
    "MPL-2.0": ("6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d",),
    "Unlicense": ("7a4d92cdb11d254973a073803be1148a5402f1b2ca67808cdb3ef78b596102cd",),
}

#: Spellings taken as the same word: pattern and what stands for it.
SPELLINGS = ((r"\blicence", "license"), (r"\bsub license", "sublicense"), (r"\bnon infringement\b", "noninfringement"),
             (r"\bmerchantibility\b", "merchantability"), (r"\bfavour", "favor"), (r"\bcopyright owner", "copyright holder"),
             (r"\bhttps\b", "http"), (r"\bmodify and or distribute\b", "modify and distribute"),
             (r"\b[1-3] (redistributions (?:of source|in binary)|neither the name)\b", "$1"),
             (r"\bneither the name of .{1,100}? nor the names of (?:its|the|other)\b", "neither the name of the copyright holder nor the names of its"),
             (r"^(?:(?:the|new|modified|revised|simplified|or|[023]|zero|two|three|clause|mit|isc|apache|bsd|0bsd|license|text) ){2,12}(?=permission |redistribution )", ""))

_YEAR = r"[<\[{(]*+(?:[0-9]{4}|yyyy|year)"
#: A line that states a copyright, with a sign or a year, or that only reserves all rights.
STATEMENT = (r"(?m)^[^\p{L}\p{N}\n©(]*+(?:(?:copyright[ \t:,]*+(?:\(c\)|©|" + _YEAR + r")|(?:\(c\)|©)[ \t]*+(?:copyright\b|" + _YEAR + r"))[^\n]*+"
             r"|all rights reserved[^\p{L}\p{N}\n]*+(?=\n|\z))")


def canonical(text: Column) -> Column:
    """Lower case, without lines that state a copyright, words parted by single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), STATEMENT, " "), r"[^\p{L}\p{N}]++", " "))


def digest(text: Column) -> Column:
    """Digest of a canonical text in which equivalent spellings are made one."""
    for spelling, word in SPELLINGS:
        text = F.regexp_replace(text, spelling, word)
    return F.sha2(text, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license, digest)`` of every known text."""
    short = spark.createDataFrame(list(LICENSES.items()), "license string, text string")
    long = spark.createDataFrame([(name, d) for name, digests in LONG_LICENSES.items() for d in digests], "license string, digest string")
    return short.select("license", digest(canonical(F.col("text"))).alias("digest")).union(long)


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, digest, license)`` for every row of ``docs(doc_id, text)``.

    ``license`` is that of ``known(license, digest)`` with the same digest, the first
    by name if several have it, else null.  Null and empty texts, and texts of
    copyright lines and punctuation alone, have no digest and match nothing.
    """
    text = F.nullif(canonical(F.col("text")), F.lit(""))
    known = known.where("digest is not null").groupBy("digest").agg(F.min("license").alias("license"))
    return docs.select("doc_id", digest(text).alias("digest")).join(known, "digest", "left").select("doc_id", "digest", "license")
