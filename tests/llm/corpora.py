"""Small test corpora. All text is synthetic, including the spam and malformed lines."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
SYLLABLES = {
    "north": "ka ri sto ven ul th an e".split(),
    "south": "mé lo ña qui ou ra an e".split(),
    "east": "жу ко ли ста да ми".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "added",
        "original",
        "rest",
        "block",
        "notes",
        "line",
        "host",
        "size",
        "lot",
    ),
    *(
        "first",
        "count",
        "window",
        "shard",
        "stream",
        "name",
        "identity",
        "_salt",
        "_",
        "a.b",
    ),
)


def generate_text(seed, n_words, lang="north"):
    """Generate sentences in a synthetic language in which short words are frequent."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4, 5])))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(texts, ids=None, langs=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    columns = [
        list(ids),
        texts,
        langs or ["north"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=DOCUMENTS_SCHEMA)


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    attributes = pa.array([[("a", 1)]] * len(table), pa.map_(pa.string(), pa.int32()))
    return table.append_column("attributes", attributes)


QUESTIONS = [generate_text(f"item {i}", 30) for i in range(3)]
BENCHMARK_ITEMS = [
    *zip([2, 10, 33], QUESTIONS),
    (10, QUESTIONS[1]),
    (100, QUESTIONS[0].upper()),
    (7, "Zebra-Quartz 42"),
    (8, "lonelyword"),
    (9, "la " * 12),
    (None, "unlisted item"),
    (11, None),
    (12, " ?! "),
]


def make_edge_case_texts():
    """Build exact and near duplicates, shared passages and lines, unusual whitespace and a long text."""
    base = generate_text("base", 200)
    passage = generate_text("passage", 70)
    footer = "All Rights Reserved"
    texts = [
        None,
        "",
        " \t\r\n",
        "\n\n",
        "x",
        "one two",
        "ONE  two",
        "1234 ?!",
        None,
        "",
    ]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\t \n"),
        base[: len(base) // 2],
    ]
    texts += [apply_random_edits(base, n_edits, n_edits) for n_edits in range(1, 12)]
    texts += [
        f"{generate_text(n, n * 7)} {passage} {generate_text(-n, 20)}" for n in range(8)
    ]
    footers = f"{footer}\r\n\n{footer.lower()}"
    texts += [
        f"{generate_text(n, 60, 'south')}\n{' ' * (n % 2)}{footers}" for n in range(11)
    ]
    texts += [f"nine times only\n{generate_text(n, 55, 'east')}" for n in range(9)]
    texts += [
        footer,
        "la " * 300,
        "la " * 60,
        "tick tock " * 200,
        "tock tick " * 40,
        "a" * 700,
    ]
    texts += [
        "a" * 50,
        "a" * 49,
        "é" * 30,
        "è" + "é" * 30,
        "😀 a b c \x00 \x0b\x0c\x1f\x85 İ É",
    ]
    texts += [
        "\x00" * 60,
        "x" + "\x00" * 55,
        "# $ % | <b> " * 30,
        "same\nsame\n \n \nsame \nSame",
    ]
    texts += [" ".join(passage.split()[:size]) for size in (49, 50)]
    texts += [
        f"{generate_text('leak', 40)} {QUESTIONS[0]}, then {QUESTIONS[1].title()}"
    ]
    texts += [
        "so " + "--".join(QUESTIONS[2].split()[5 : 5 + size]) + " on"
        for size in (9, 10)
    ]
    texts += ["a ZEBRA quartz_42!", "zebra quartz", "(lonelyword)", "an unlisted item"]
    return [
        *texts,
        f"{generate_text('long', 40_000)} {passage}\n{footer}\n{QUESTIONS[2]}",
    ]


def make_edge_case_documents():
    texts = make_edge_case_texts()
    ids = [i * 2**33 - 2**35 for i in range(len(texts))]
    random.Random(1).shuffle(ids)
    langs = [
        _infer_language(text or "") if i % 9 else None for i, text in enumerate(texts)
    ]
    sources = [["web", "web", "Web", "é", None, ""][i % 6] for i in range(len(texts))]
    return documents(texts, ids, langs, sources)


def make_duplicate_id_documents():
    """Build the edge-case documents with duplicate rows, IDs shared across texts, and null IDs."""
    table = make_edge_case_documents()
    ids = [None if i % 7 == 3 else i // 2 for i in range(len(table))]
    table = table.set_column(0, "doc_id", pa.array(ids, pa.int64()))
    return pa.concat_tables([table, table.slice(8, 30)])


def generate_random_texts(seed, n_texts, alphabet, max_length, sep=""):
    """Generate random texts from a small alphabet to produce many kinds of overlap."""
    rng = random.Random(seed)
    return [
        sep.join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(n_texts)
    ]


def generate_spam(seed):
    """Generate one of four kinds of spam text, selected by the seed."""
    words = generate_text(seed, 120).split()
    return [
        " ".join(f"{word}{symbol * 3}" for word, symbol in product(words[:30], "#$%&")),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:1] * 120),
    ][seed % 4]


def write_data_dir(folder, table, items=BENCHMARK_ITEMS):
    pq.write_table(table, folder / "documents.parquet", row_group_size=20)
    columns = [[item[column] for item in items] for column in range(2)]
    pq.write_table(
        pa.table(columns, schema=BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def _infer_language(text):
    return "east" if "жу" in text else "south" if "ña" in text else "north"
