"""Secret scan: credentials in texts, with false positives removed by a random forest.

Candidates are runs of at least ``MIN_CHARS`` credential characters with a
digit, and all values assigned to a credential's name.  A forest judges every
one of them from its length, changes of character class, dictionary words, path
parts and neighbouring words.  It learns from labelled findings: those the
caller has, invented examples of usual forms, and candidates of the corpus that
a published key format or an assignment proves to be secrets, or a number, host
name, date or identifier format proves to be none.

A text is matched once.  The trees become column expressions, so verdicts and
redaction need nothing but the row itself: no text moves between tasks.  All
steps are DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.spans import row_keys
from feedyard.session import read_table, reliable_checkpoint

MIN_CHARS = 16
CONTEXT_CHARS = 60
FILLER = "[secret]"
#: Documents whose candidates the forest may learn from, about, and labelled findings of either kind, at most.
TRAINING_DOCUMENTS = 50_000
TRAINING_FINDINGS = 10_000
FINDING = "before string, value string, after string, label int"
#: Stands around candidates while a text is in pieces; where a text has it, ESCAPE stands in for it.
MARK, ESCAPE = "\x01", "\x02"
CLOSING = ".,;:)]}>"

PASSWORD_WORDS = r"(?i)(passw(or)?d|passwd|pwd)"
CREDENTIAL_WORDS = (
    r"(?i)(token|secret|passw(or)?d|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i))|bearer|credential)"
)
ASSIGNED = r"""["']?\s*(:|=|=>|:=)\s*["']?$"""
CHARS = r"A-Za-z0-9+/_.\-"
#: The place after a credential's name and an assignment; the cheap test for a sign of assignment comes first.
_AFTER_NAME = rf"""(?<=[:=>][\s"']{{0,4}})(?<={CREDENTIAL_WORDS}\w{{0,40}}["']?\s{{0,3}}(?:=>|:=|:|=)\s{{0,3}}"""
_QUOTED = rf"""{_AFTER_NAME}["'])[^"'\n]++(?=["'])"""
#: Ends before the next parameter of a URL.  Possessive groups take no stack, however long the value.
_BARE = rf"""{_AFTER_NAME}["']?)(?!&\w++=)[^\s"'](?:[^\s"'&]++|&(?!\w++=))*+"""
#: Not a name with a value assigned; "=" belongs to a value as padding at its end only.
_LONG = (
    rf"""(?<![{CHARS}])(?![A-Za-z_][\w.\-]*+=["']?[^\s="'])(?=[{CHARS}&&[^0-9]]*+[0-9])"""
    rf"[{CHARS}]{{{MIN_CHARS - 1},}}[{CHARS}&&[^.]](?:=+(?![{CHARS}]))?"
)
CANDIDATE = f"(?:{_QUOTED}|{_BARE}|{_LONG})"
HARMLESS_WORDS = r"(?i)\b(example|sample|test|dummy|commit|sha\d*|md5|checksum|digest|uuid|card|phone|order|isbn|version)\b"
#: Formats that providers publish for their keys.
KEY_FORMATS = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    r"|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]*)$"
)
#: Numbers, dates, identifiers, host names and file names.
OTHER_FORMATS = (
    r"^([0-9.+-]+|[0-9]{4}-[0-9]{2}-[0-9]{2}T?[0-9.-]*|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|([A-Za-z0-9-]*[.])*[A-Za-z0-9-]+[.](com|org|net|edu|io|html?|json|txt|png|jpg|py|js)[.]?)$"
)
#: What programs assign instead of a value: constants, calls and look-ups.
CODE = r"^((?i:none|null|nil|true|false|undefined)|[A-Za-z_][A-Za-z0-9_.]*[(\[].*|[$][{(].*)$"
#: A word of prose, as after "the secret: ".
PLAIN_WORD = r"^\p{L}[\p{Ll}'-]*$"
#: Words common in host names, paths and identifiers.
DICTIONARY = """
access account admin api app archive asset auth backup bin blob bucket build cache client cloud com common config content
core css data date default demo dev dist doc docs download edu email example file files first for from home host html http
https image images index info item json key lib license local log mail main master name net new number object one order org
page path photo post prod product public query release report request resource result root sample script server service
session site source src staging static style system table temp test text the this time token type update upload user users
value version video view web with www year your
""".split()


def _pieces(text: Column) -> Column:
    """A text cut at its candidates, which are the pieces with odd numbers from 0."""
    escaped = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "b")), F.lit(MARK), F.lit(ESCAPE + "a"))
    return F.split(F.regexp_replace(escaped, CANDIDATE, f"{MARK}$0{MARK}"), MARK, -1)


def _restored(piece: Column) -> Column:
    return F.replace(F.replace(piece, F.lit(ESCAPE + "a"), F.lit(MARK)), F.lit(ESCAPE + "b"), F.lit(ESCAPE))


def _findings(pieces: Column) -> Column:
    """One struct for each candidate: ``gap``, the characters since the last one, ``raw``, its own, and what is judged.

    Closing punctuation is no part of a value unless a quote follows; a value of nothing else is empty and no secret.
    """

    def finding(piece: Column, i: Column) -> Column:
        following = F.get(pieces, i + 1)
        core = F.rtrim(piece, F.lit(CLOSING))
        value = F.when((core != "") & F.left(following, F.lit(1)).isin("'", '"'), piece).otherwise(core)
        return F.struct(
            F.length(_restored(F.get(pieces, i - 1))).alias("gap"),
            F.length(_restored(piece)).alias("raw"),
            F.right(F.get(pieces, i - 1), F.lit(CONTEXT_CHARS)).alias("before"),
            _restored(value).alias("value"),
            F.left(F.concat(F.substring(piece, F.length(value) + 1, F.length(piece)), following), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    return F.array_compact(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, finding(p, i))))


def known_label(value: Column, before: Column) -> Column:
    """1 for proven secrets, 0 for proven others, null where no rule decides."""
    named = lambda words: before.rlike(words + r"\w*" + ASSIGNED)
    prose = before.rlike(r":\s+$") & value.rlike(PLAIN_WORD)
    by_format = F.when(value.rlike(KEY_FORMATS), 1).when(value.rlike(CODE), 0).when(named(PASSWORD_WORDS), 1)
    return by_format.when(value.rlike(OTHER_FORMATS) | prose, 0).when(named(CREDENTIAL_WORDS), 1)


def measures(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest sees of a candidate."""
    n = F.greatest(F.length(value), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    runs = F.regexp_count(value, F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    flag = lambda c: c.cast("double")
    return {
        "length": F.least(n, F.lit(200)).cast("double"),
        "transitions": (runs - 1) / n,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "beyond_hex": share("[g-zG-Z]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / n,
        "path": share("[/.]"),
        "code": flag(value.rlike(CODE)),
        "hyphens": share("-"),
        "plain_word": flag(value.rlike(PLAIN_WORD)),
        "in_path": flag(before.rlike(r"[/:@\\]$") | after.rlike(r"^[:@\\]")),
        "assigned": flag(before.rlike(ASSIGNED)),
        "quoted": flag(before.rlike("[\"']$")),
        "after_blank": flag(before.rlike(r":\s+$")),
        "credential_word": flag(before.rlike(CREDENTIAL_WORDS + r"\w*" + ASSIGNED)),
        "harmless_word": flag(before.rlike(HARMLESS_WORDS) | after.rlike(HARMLESS_WORDS)),
    }


def invented_findings(n: int = 3_000, seed: int = 7) -> list[tuple[str, str, str, int]]:
    """``before, value, after, label`` of made-up candidates in the usual forms of secrets and of other strings."""
    rng = random.Random(seed)
    some = lambda alphabet, low, high: "".join(rng.choice(alphabet) for _ in range(rng.randint(low, high)))
    word = lambda: some(string.ascii_lowercase, 3, 10)
    key = lambda: rng.choice(
        [
            some("0123456789abcdef", 32, 64),
            some(string.ascii_letters + string.digits + "+/", 20, 60),
            some(string.ascii_letters + string.digits + "-_", 16, 48),
            "AKIA" + some(string.ascii_uppercase + string.digits, 16, 16),
            "ghp_" + some(string.ascii_letters + string.digits, 36, 36),
        ]
    )
    password = lambda: rng.choice([word().title() + some(string.digits, 1, 4) + some("!?#%*x", 1, 3), some(string.ascii_letters + string.digits, 6, 14)])
    phrase = lambda: f"{word()} {word()}"
    code = lambda: rng.choice(["None", "null", "true", "undefined", f"{word()}_{word()}({word()})", f"{word()}[{word()}]", "${" + word().upper() + "}"])
    other = lambda: rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            some(string.digits, 16, 24),
            f"20{some(string.digits, 2, 2)}-1{some('012', 1, 1)}-{some('12', 2, 2)}T{some('1', 2, 2)}-00",
            f"{word()}{some(string.digits, 1, 2)}.{word()}.example.com",
            f"img/{word()}/{word()}-{some(string.digits, 3, 6)}.png",
            f"{word()}-{word()}-{some(string.digits, 1, 4)}-{word()}",
        ]
    )
    names = ["token", "api_key", "API_KEY", "client_secret", "password", "PASSWD", "access_key", "auth_token", "SECRET", "private-key"]
    quoted = lambda: rng.choice(names) + rng.choice([' = "', '="', ": '", '": "', " := '", ' => "'])
    bare = lambda: rng.choice(names) + rng.choice(["=", ": ", " = ", ":"])
    prose = lambda: f"{word()} {word()} "
    kinds = [
        (1, quoted, key), (1, bare, key), (1, quoted, password), (1, bare, password), (1, quoted, phrase),
        (1, lambda: rng.choice(names) + "=", word),
        (1, lambda: f"the {rng.choice(['key', 'token', 'credential'])} is ", lambda: rng.choice(["AKIA", "ASIA"]) + some(string.ascii_uppercase + string.digits, 16, 16)),
        (0, bare, code), (0, lambda: f"the {rng.choice(names[:2])}: ", word), (0, prose, other), (0, lambda: f"{word()} = ", other),
        (0, lambda: rng.choice(["commit ", "sha256 ", "checksum: ", "digest=", "md5 "]), lambda: some("0123456789abcdef", 32, 64)),
        (0, lambda: "https://" + word() + ".org/", lambda: f"{word()}/{word()}-{some(string.digits, 2, 8)}.html"),
    ]
    made = [(label, before(), value()) for label, before, value in (kinds[i % len(kinds)] for i in range(n))]
    return [(prose() + before, value, before[-1] if before[-1] in "\"'" else " " + word(), label) for label, before, value in made]


@dataclass(frozen=True)
class Forest:
    """Decision trees over ``measures``: nested ``(measure, threshold, below or equal, above)`` with votes as leaves."""

    trees: tuple

    def probability(self, value: Column, before: Column, after: Column) -> Column:
        """The share of trees that take a candidate for a secret."""
        seen = F.struct(*[m.alias(name) for name, m in measures(value, before, after).items()])
        return F.when(value == "", 0.0).otherwise(F.transform(F.array(seen), self._votes)[0])

    def _votes(self, seen: Column) -> Column:
        def vote(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, threshold, low, high = node
            return F.when(seen[name] <= threshold, vote(low)).otherwise(vote(high))

        return sum((vote(t) for t in self.trees[1:]), vote(self.trees[0])) / len(self.trees)


def _trees(description: str, names: list[str]) -> tuple:
    """The trees that Spark ML describes as text, one condition or prediction a line."""
    lines = iter(re.findall(r"Tree \d+|If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", description))

    def node(line):
        feature, threshold, prediction = line
        return float(prediction) if prediction else (names[int(feature)], float(threshold), node(next(lines)), node(next(lines)))

    return tuple(node(next(lines)) for line in lines)


def train(findings: DataFrame) -> Forest:
    """Fit the forest on rows of ``before, value, after, label``, 1 for secrets and 0 for others.

    At most ``TRAINING_FINDINGS`` of either label, chosen by a hash, take part,
    beside the invented ones.
    """
    by_hash = findings.select("before", "value", "after", "label").orderBy(F.xxhash64("value", "before"), "value", "before", "after")
    given = [by_hash.where(F.col("label") == label).limit(TRAINING_FINDINGS) for label in (0, 1)]
    rows = given[0].unionByName(given[1]).unionByName(findings.sparkSession.createDataFrame(invented_findings(), FINDING))
    seen = measures(F.col("value"), F.col("before"), F.col("after"))
    vectors = VectorAssembler(inputCols=list(seen), outputCol="features")
    rows = reliable_checkpoint(rows.select(F.col("label").cast("double").alias("label"), *[m.alias(n) for n, m in seen.items()]))
    forest = RandomForestClassifier(numTrees=20, maxDepth=7, seed=7).fit(vectors.transform(rows))
    return Forest(_trees(forest.toDebugString, list(seen)))


def fit(docs: DataFrame, labelled: DataFrame | None = None) -> Forest:
    """Train on candidates of ``docs`` that a rule can label, and on ``labelled`` findings if there are any.

    Of more than ``TRAINING_DOCUMENTS`` documents, a share chosen by a hash of the text takes part.
    """
    parts = max(docs.count() // TRAINING_DOCUMENTS, 1)
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0)
    found = some.select(_pieces(F.col("text")).alias("pieces")).select(F.inline(_findings(F.col("pieces"))))
    ruled = found.select("before", "value", "after", known_label(F.col("value"), F.col("before")).alias("label")).where("label is not null")
    ruled = reliable_checkpoint(ruled)
    return train(ruled if labelled is None else ruled.unionByName(labelled.select(ruled.columns)))


def scan(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Every candidate of ``docs`` with ``probability`` of being a secret and the verdict ``is_secret``.

    Columns: ``doc_id``, the row's keys, ``start`` and ``end`` in characters,
    ``value``, ``probability`` and ``is_secret``.  Rows that repeat doc_id and
    text are reported once.  Null and empty texts have no candidates.
    """
    forest = forest or fit(docs)
    keys = row_keys()
    pieces = docs.select("doc_id", *[k.alias(n) for n, k in keys.items()], _pieces(F.col("text")).alias("pieces"))
    rows = pieces.select("doc_id", *keys, F.posexplode(_findings(F.col("pieces"))).alias("n", "f")).select("doc_id", *keys, "n", "f.*")
    before = F.sum(F.col("gap") + F.col("raw")).over(Window.partitionBy(*keys).orderBy("n")) - F.col("raw")
    placed = rows.dropDuplicates([*keys, "n"]).withColumn("start", before.cast("int"))
    judged = placed.where("value <> ''").withColumn("probability", forest.probability(F.col("value"), F.col("before"), F.col("after")))
    end = (F.col("start") + F.length("value")).alias("end")
    return judged.select("doc_id", *keys, "start", end, "value", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def redacted(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """``docs`` with each secret replaced by ``FILLER``; all rows and columns stay, in place."""
    forest = forest or fit(docs)
    pieces = docs.select(F.struct("*").alias("row"), _pieces(F.col("text")).alias("pieces"))
    found = pieces.select("row", "pieces", _findings(F.col("pieces")).alias("found"))

    def shown(piece: Column, i: Column) -> Column:
        f = F.get(F.col("found"), F.floor(i / 2).cast("int"))
        secret = (i % 2 == 1) & (forest.probability(f["value"], f["before"], f["after"]) >= 0.5)
        rest = F.substring(_restored(piece), F.length(f["value"]) + 1, F.length(piece))
        return F.when(secret, F.concat(F.lit(FILLER), rest)).otherwise(_restored(piece))

    text = F.when(F.size("found") > 0, F.array_join(F.transform("pieces", shown), "")).otherwise(F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidates of the documents with their verdicts; values are shown as digests only."""
    found = scan(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
