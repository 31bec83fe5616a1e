"""Generate labelled PII examples by inserting synthetic values into unlabelled corpus text.

All values are randomly generated, not taken from real people.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, regexp_replace, substring

from trialmill.llm.pii_candidates import NON_PII_KEYWORDS, PII_KEYWORDS, passes_luhn
from trialmill.llm.sampling import sample_by_hash

# Each template placeholder expands to a random character from its alphabet, and ~ to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "mailbox": [
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~ at ~ dot net",
        "~é.~@~.fr",
        "~.~#@~.~.com",
    ],
    "host": [
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%:%%%%",
        "%%:%%:%%:%%:%%:%#",
    ],
    "account": [
        *["#" * 16] * 3,
        *("#### #### #### ####", "####-####-####-####", "####.####.####.####"),
        *("3### ###### #####", "DE## #### #### #### #### ##", "GB##^^^^##############"),
    ],
    "telephone": ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
    "ssn": ["###-##-####"],
    "secret": ["sk-#" + "*" * 31, "ghp_#" + "*" * 35, "AKIA#" + "^" * 15],
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_PII_TEMPLATES = {
    "account": ["#" * 12, "#" * 13, "#" * 15, "#" * 19],
    "telephone": ["#" * 10, "0### ######", "###-####", "0##/#######", "### ### ###"],
    "ssn": ["#" * 9, "### ## ####"],
    "birthdate": [
        "19##-0#-1#",
        "1#/0#/19##",
        "2#.0#.20##",
        "1# March 19##",
        "June #, 20##",
    ],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "^" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ],
}
# Formats that are never PII.
_NON_PII_TEMPLATES = [
    *(
        "1#:##:##",
        "19## - 20##",
        "19##-20##",
        "#.##.##",
        "#.######",
        "## ### ###",
        "#.#.#.#.#",
    ),
    *("978-#-###-#####-#", "# ## # ## ##", "19## 19## 20## 20##", "0.################"),
    *("~ at ~.com", "~/~/~#/~", "~_~_~_v#", "password is ~ed", "3##.4##.###.###"),
]
_CONTEXT_WORDS = 8
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 6_000, max_documents: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and `spans` for `train_detector`.

    Each text embeds one PII value or hard negative, optionally preceded by a keyword, in a snippet
    from the middle of a document. Up to `max_documents` documents are sampled by id hash, and words
    containing digits or @ are removed first. With no documents, values have no surrounding snippet.
    """
    snippet = substring(
        "text", (length("text") / 2).cast("int"), lit(24 * _CONTEXT_WORDS)
    )
    clean_snippet = regexp_replace(snippet, r"\S*[0-9@]\S*", "")
    sampled = sample_by_hash(
        docs.select("doc_id", clean_snippet), max_documents, "doc_id"
    ).collect()
    contexts = sorted(passage.split() for _, passage in sampled if passage) or [[]]

    rng = Random(seed)
    texts, spans = zip(
        *(_generate_example(rng, rng.choice(contexts)) for _ in range(n_examples))
    )
    examples = pa.table({"text": texts, "spans": pa.array(spans, _SPANS_TYPE)})
    return docs.sparkSession.createDataFrame(examples)


def _generate_example(
    rng: Random, words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    templates = rng.choice(
        [
            _UNAMBIGUOUS_PII_TEMPLATES,
            _UNAMBIGUOUS_PII_TEMPLATES,
            _AMBIGUOUS_PII_TEMPLATES,
            _AMBIGUOUS_PII_TEMPLATES,
            {None: _NON_PII_TEMPLATES},
        ]
    )
    kind = rng.choice(list(templates))
    value = _fill_template(rng, rng.choice(templates[kind]))
    if kind == "account" and rng.random() < 0.5:
        value = next(
            candidate
            for check_digit in string.digits
            if passes_luhn(candidate := value[:-1] + check_digit)
        )

    keywords = rng.choice([(), (), PII_KEYWORDS.get(kind, ()), NON_PII_KEYWORDS])
    prefix = "".join(word + " " for word in words[:_CONTEXT_WORDS])
    if keywords:
        keyword = rng.choice([str.lower, str.title, str.upper])(rng.choice(keywords))
        prefix += keyword + rng.choice(
            [" ", ": ", " = ", ' = "', " number ", " is ", " no. "]
        )
    suffix = rng.choice([" ", " ", ". ", ", ", "\n", '" ']) + " ".join(
        words[_CONTEXT_WORDS:]
    )

    if keywords is NON_PII_KEYWORDS:
        is_pii = templates is _UNAMBIGUOUS_PII_TEMPLATES and kind in (
            "mailbox",
            "host",
            "secret",
        )
    else:
        is_pii = templates is _UNAMBIGUOUS_PII_TEMPLATES or bool(keywords)
    return (
        prefix + value + suffix,
        [(kind, len(prefix), len(prefix) + len(value))] * is_pii,
    )


def _fill_template(rng: Random, template: str) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))
