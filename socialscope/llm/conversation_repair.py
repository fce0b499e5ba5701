"""Repair of conversations so that roles alternate: an optional system turn, then user and assistant in turn.

Every turn gets one letter that says all that its repair depends on: its role's initial and its fault. A
conversation thus becomes a short word, and equal words are repaired once. The words of all conversations
are sorted from their ends, so that words with a common ending stand together and form an automaton in which
each ending is one node. For each node and each place in the expected order of roles, the cheapest way to go
on and its first edit are found once, from those of the node after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.llm.storage import stored

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
#: Places in the order of roles: at the start, after the system turn, after a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or changed turn gets at each place, and the place after it.
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Costs of the edits; a turn cut off mid-sentence costs TRUNCATED more unless it is deleted.
KEEP, INSERT, REROLE, DELETE, TRUNCATED = 0, 2, 2, 3, 1
#: Letter of a turn that must go. Others have their role's initial, in upper case if the turn is cut off, or ``o``.
GONE = "x"


def with_inserts(found: list[tuple[int, str]]) -> tuple[tuple[int, str], ...]:
    """The cheapest cost and first edit at each place, when turns may also be inserted there."""
    for _ in range(2):  # after two inserted turns the order is where it was
        found = [min(own, (INSERT + found[AFTER[place]][0], "I")) for place, own in enumerate(found)]
    return tuple(found)


#: What is left to do after the last turn. The order may end at the start or after an assistant's turn.
LAST = with_inserts([(0, ""), (1 << 60, ""), (1 << 60, ""), (0, "")])


def kept(letter: str, place: int) -> int | None:
    """The place after a turn that is kept, or None if its role can't stand there."""
    role = letter.lower()
    if role == "s" and place == START:
        return SYSTEM
    return AFTER[place] if role == EXPECTED[place][0] else None


@cache
def best_edits(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, str], ...]:
    """The cheapest cost and first edit at each place before a turn, given the costs after it.

    Of equally cheap edits the first in the alphabet wins. Each edit leads to one place only, so this is also
    the alphabetically first of the cheapest sequences.
    """
    found = []
    for place in range(4):
        options = [(DELETE + after[place], "D")]
        if letter != GONE:
            extra = TRUNCATED * letter.isupper()
            options.append((REROLE + extra + after[AFTER[place]], "R"))
            if (following := kept(letter, place)) is not None:
                options.append((KEEP + extra + after[following], "K"))
        found.append(min(options))
    return with_inserts(found)


def edits(word: str, nodes: list[tuple[int, tuple[tuple[int, str], ...]]]) -> str:
    """The initials of the edits for a word, from the nodes of its endings, shortest first."""
    place, at, found = START, len(word), []
    while edit := nodes[at][1][place][1]:
        found.append(edit)
        if edit == "K":
            place = kept(word[-at], place)
        elif edit != "D":
            place = AFTER[place]
        at -= edit != "I"
    return "".join(found)


def repaired_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each word; words come sorted from their ends, and common endings are solved once.

    A node holds the cost of its ending from the start and, for each place, the cost above that and the edit.
    """
    last, nodes = "", [(0, LAST)]
    for batch in batches:
        costs, audits = [], []
        for word in batch.column(0).to_pylist():
            shared = 0
            for a, b in zip(reversed(word), reversed(last)):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for letter in word[len(word) - shared - 1 :: -1] if shared < len(word) else "":
                base, after = nodes[-1]
                found = best_edits(letter, tuple(cost for cost, _ in after))
                least = found[START][0]
                nodes.append((base + least, tuple((cost - least, edit) for cost, edit in found)))
            last = word
            costs.append(nodes[-1][0] + nodes[-1][1][START][0])
            audits.append(edits(word, nodes))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["word", "cost", "audit"])


class Conversation:
    """What is known of a conversation while its turns pass by in order: a letter and a digest for each."""

    def __init__(self, key: object) -> None:
        self.key = key
        self.letters: list[str] = []
        self.seen: set[bytes] = set()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.numbers = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and (not self.numbers or turn != self.last):
            self.first = self.first if self.numbers else turn
            self.last, self.numbers = turn, self.numbers + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if digest in self.seen else "truncated" if end not in SENTENCE_ENDS else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        self.letters.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"id": self.key, "word": "".join(self.letters), "gaps": gaps, **self.faults}


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one partition and in order; nulls come first."""
    return turns.repartition("id").sortWithinPartitions("id", *first, "turn", "role", "text")


def cleaned(turns: DataFrame, key: str) -> DataFrame:
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    return turns.select(F.col(key).alias("id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))


def repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, its faults and its cheapest repair.

    Turns are taken in the order of ``turn``, nulls first; equal ones by role and text. Null roles and texts are one
    space. A turn counts for its first fault: ``blank`` text, a ``duplicate`` of an earlier role and text, or
    ``truncated`` before a sentence end. ``illegal`` counts neighbours whose roles can't follow each other, and
    ``gaps`` the numbers missing between the first and the last turn. Blank and repeated turns are deleted.
    ``audit`` has the initials of the edits (keep, rerole, delete, insert) in order, and ``cost`` their cost; of
    equally cheap repairs the alphabetically first is taken. Other columns are ignored.
    """

    kind = turns.schema[key].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for own, *turn in rows_of(batch):
                if now is None or own != now.key:
                    done += [now.row()] if now else []
                    now = Conversation(own)
                now.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema(batch))
            last = batch
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema(last))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field(0), ("word", pa.string()), *((name, pa.int64()) for name in COUNTS)])

    found = stored(in_order(cleaned(turns, key)).mapInArrow(read, f"id {kind}, word string, {' long, '.join(COUNTS)} long"))
    # Words are reversed for sorting, so that common endings stand together.
    words = found.select("word", F.reverse("word").alias("ending")).distinct()
    words = words.repartitionByRange("ending").sortWithinPartitions("ending").select("word")
    solved = words.mapInArrow(repaired_words, "word string, cost long, audit string")
    return found.join(solved, "word").select(F.col("id").alias(key), *COUNTS, "cost", "audit")


def repaired_turns(turns: DataFrame, found: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns that are left after the repairs ``found``, with inserted ones and new roles, and each one's edit.

    ``position`` counts a conversation's turns from 1. Rows of a conversation stand together and in order.
    """
    rows = cleaned(turns, key).withColumn("audit", F.lit(None).cast("string"))
    audits = found.select(F.col(key).alias("id"), "audit")
    # Each conversation's edits come before its turns.
    both = in_order(rows.unionByName(audits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull()), "is_turn")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, place, position = None, "", 0, START, 0

        def insert_due(out: list[tuple]) -> None:
            nonlocal at, place, position
            while audit[at : at + 1] == "I":
                position += 1
                out.append((own, position, None, EXPECTED[place], "", "I"))
                at, place = at + 1, AFTER[place]

        kinds = None
        for batch in batches:
            out: list[tuple] = []
            for key, turn, role, text, edits in rows_of(batch):
                if edits is not None:
                    insert_due(out)
                    own, audit, at, place, position = key, edits, 0, START, 0
                    continue
                insert_due(out)
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                position += 1
                if edit == "R":
                    role, place = EXPECTED[place], AFTER[place]
                else:
                    place = kept(role[:1], place)
                out.append((own, position, turn, role, text, edit))
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield turn_batch(out, kinds)
        if kinds:
            out = []
            insert_due(out)
            yield turn_batch(out, kinds)

    def turn_batch(out: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [key, "position", "turn", "role", "text", "edit"])

    kind = turns.schema[key].dataType.simpleString()
    rows = both.select("id", "turn", "role", "text", "audit")
    return rows.mapInArrow(read, f"`{key}` {kind}, position long, turn long, role string, text string, edit string")


def text_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation's lines ``role:text``, read in the order that ``repaired_turns`` gives."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, kind = None, None, None
        for batch in batches:
            kind, ids, found = batch.schema.field(0).type, [], []
            for name, position, role, text in rows_of(batch):
                if position == 1:
                    if digest:
                        ids.append(own)
                        found.append(digest.hexdigest())
                    own, digest = name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], [key, "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([digest.hexdigest()])], [key, "repaired_sha256"])

    kind = repaired.schema[key].dataType.simpleString()
    return repaired.select(key, "position", "role", "text").mapInArrow(read, f"`{key}` {kind}, repaired_sha256 string")
