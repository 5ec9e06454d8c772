"""Convert email and forum threads into chats by linking each quotation to its source message.

Lines starting with ``>`` are quoted, and the number of markers is the quote level. Lines at the same level are joined
and split into sentences, called *passages*, so matching does not depend on line wrapping or on how much was quoted.
Each passage is hashed ignoring case, punctuation and whitespace, then joined to the message that first wrote it.

Everything runs in Spark SQL. No step collects a conversation into one task, so a single thread can safely contain
most of the messages.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.corpus import pack_columns, unpack_columns
from platbook.operators.columns import with_columns_once
from platbook.operators.ordering import with_position, with_previous
from platbook.operators.sizing import lookup_join
from platbook.sources.workspace import checkpoint

# The attribution line that an email client adds before a deeper quotation, such as "On Monday, Kim wrote:".
_ATTRIBUTION = r"(?dm)^(>*+).*+(?<=:)(?<=(?:wrote|writes|écrit ?|escribió|schrieb.{0,80}):)\n(?=(?:\1\h*\n)?\1>)"
# A run of consecutive lines at the same quote level.
_QUOTE_LEVEL = r"(?dm)^(>*+).*+(?:\n\1(?!>).*+)*+"
_SENTENCE_ENDS = ".!?。！？"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Compute the reply order of ``messages`` (``conv_id``, ``turn``, ``text``) and strip quotations from ``text``.

    A message's parent is the earlier message in its conversation that it quotes most at its shallowest level.
    Passages written by several messages are down-weighted, and ties go to the later message. If no earlier message is
    quoted, the parent is the previous one. All rows and columns are preserved, and these are added or replaced:

    - ``message_no``: the zero-based index in ``turn`` order, and ``reply_to``: the parent's ``message_no``;
    - ``position``: the zero-based index in a preorder traversal of the reply tree, and ``depth`` in that tree;
    - ``quote_levels``, ``quoted_passages``, and ``linked_passages``, the quoted passages whose source was found.

    Null turns sort last, and ties on ``turn`` are broken by content. Duplicate rows are separate messages. All rows
    with a null ``conv_id`` form one conversation. Null text stays null, and fully quoted text becomes empty.
    Long texts are not truncated, and empty input returns no rows.
    """
    packed = pack_columns(
        messages,
        thread=F.struct("conv_id"),
        undated=F.isnull("turn"),
        turn=F.col("turn"),
    )
    packed = with_columns_once(
        packed,
        {
            "content": F.xxhash64(F.to_json("row")),
            "tidy": _normalize_message(F.col("row.text")),
        },
    )
    # From here on each message holds only its unquoted text, which is shuffled just once more, in the final join.
    parsed = checkpoint(
        packed.withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "row": F.col("row").withField("text", _strip_quotations(F.col("tidy"))),
                "levels": _hash_passages(F.col("tidy")),
            }
        ).drop("tidy")
    )
    numbered, _ = with_position(
        parsed.drop("row", "levels"),
        ["thread", "undated", "turn", "content", "id"],
        "message",
    )

    quote_sources = checkpoint(
        _find_quoted_sources(numbered.join(parsed.select("id", "levels"), "id"))
    )
    replies = numbered.select("id", "thread", "message").join(
        quote_sources, "message", "left"
    )
    thread_stats = replies.groupBy("thread").agg(
        F.min("message").alias("root"),
        F.count("*").alias("messages"),
        F.bool_or(F.col("source") != F.col("message") - 1).alias("branches"),
    )
    parent = F.when(
        F.col("message") != F.col("root"), F.coalesce("source", F.col("message") - 1)
    )
    tree = checkpoint(
        lookup_join(replies, thread_stats, ["thread"])
        .withColumn("parent", parent)
        .drop("thread")
    )

    # Threads without branches are already in reply order, so they skip the traversal.
    positioned = tree.join(
        _order_depth_first(tree.filter("branches")), "message", "left"
    )
    message_no = F.col("message") - F.col("root")
    return unpack_columns(
        parsed.select("id", "row").join(positioned, "id"),
        {
            "message_no": message_no,
            "reply_to": F.col("parent") - F.col("root"),
            **{name: F.coalesce(name, message_no) for name in ("position", "depth")},
            **{
                name: F.coalesce(name, F.lit(0))
                for name in ("quote_levels", "quoted_passages", "linked_passages")
            },
        },
    )


def to_chats(threaded: DataFrame, *, messages_per_part: int = 256) -> DataFrame:
    """Collect each conversation into a ``(role, content)`` list in reply order; split long ones into numbered parts."""
    part = F.expr(f"position div {messages_per_part} as part")
    sorted_messages = F.array_sort(
        F.collect_list(F.struct("position", "role", F.col("text").alias("content")))
    )
    messages = F.transform(
        sorted_messages, lambda message: message.dropFields("position")
    )
    return threaded.groupBy("conv_id", part).agg(messages.alias("messages"))


def _normalize_message(text: Column) -> Column:
    """Normalize line endings, remove whitespace before leading quote markers, and drop attribution lines."""
    lines = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    compacted = F.regexp_replace(lines, r"(?dm)(?:^|\G)\h*+>", ">")
    return F.when(
        text.contains(">"), F.regexp_replace(compacted, _ATTRIBUTION, "")
    ).otherwise(lines)


def _strip_quotations(normalized: Column) -> Column:
    unquoted_lines = F.filter(
        F.split(normalized, "\n"), lambda line: ~line.startswith(">")
    )
    return F.btrim(F.array_join(unquoted_lines, "\n"), F.lit(" \t\n"))


def _hash_passages(normalized: Column) -> Column:
    """Return the quote ``level`` of each run of lines, with the hash and character count of each of its passages."""

    def split_passages(lines: Column) -> Column:
        compacted = F.replace(F.replace(F.lower(lines), F.lit(" ")), F.lit(">"))
        delimited = F.replace(compacted, F.lit("\n\n"), F.lit("."))
        cleaned = F.regexp_replace(delimited, rf"[^\p{{L}}\p{{N}}{_SENTENCE_ENDS}]", "")
        passages = F.split(cleaned, f"[{_SENTENCE_ENDS}]")
        level = F.length(lines) - F.length(F.ltrim(lines, F.lit(">")))
        return F.struct(
            level.alias("level"), F.array_remove(passages, "").alias("passages")
        )

    def hash_run(run: Column) -> Column:
        hashes, lengths = (
            F.transform(run["passages"], lambda text: func(text))
            for func in (F.xxhash64, F.length)
        )
        return F.struct(
            run["level"].alias("level"),
            hashes.alias("passage"),
            lengths.alias("letters"),
        )

    return F.transform(
        F.transform(
            F.regexp_extract_all(normalized, F.lit(_QUOTE_LEVEL), 0), split_passages
        ),
        hash_run,
    )


def _find_quoted_sources(numbered: DataFrame) -> DataFrame:
    """Return quote counts for each message with quotations, and the ``source`` it replies to, if found."""
    levels = checkpoint(numbered.select("thread", "message", F.inline("levels")))
    passages = levels.select(
        "thread", "message", "level", F.inline(F.arrays_zip("passage", "letters"))
    )
    originals = passages.filter("level = 0").groupBy("thread", "passage")
    originals = originals.agg(
        F.min("message").alias("author"), F.count("*").alias("uses")
    )
    quoted = lookup_join(passages.filter("level > 0"), originals, ["thread", "passage"])
    scores = quoted.groupBy(
        "message", "level", F.expr("if(author < message, author, null) as source")
    )
    scores = scores.agg(
        F.expr("sum(1024L * letters div uses) as weight"),
        F.count("*").alias("passages"),
    )
    return scores.groupBy("message").agg(
        F.expr("max(struct(-level, weight, source)) filter (where source is not null)")[
            "source"
        ].alias("source"),
        F.max("level").alias("quote_levels"),
        F.sum("passages").alias("quoted_passages"),
        F.expr("sum(passages) filter (where source is not null) as linked_passages"),
    )


def _order_depth_first(tree: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` as prefix sums over the Euler tour of its thread.

    The tour enters message ``m`` at step ``2m``, visits its replies, and exits at step ``2m + 1``. Each step points to
    its predecessor. Pointer jumping doubles the summed range on each pass, so passes are logarithmic in thread length.
    """
    nodes = tree.select("message", "parent", "messages")
    max_thread_size = nodes.agg(F.max("messages")).first()[0]
    if max_thread_size is None:
        return nodes.selectExpr("message", "0L as position", "0L as depth")
    # Give each root a unique synthetic parent so that roots are not treated as siblings.
    sibling_groups = nodes.withColumn(
        "family", F.expr("coalesce(parent, -1 - message)")
    )
    entry_steps = with_previous(
        sibling_groups, ["family"], ["message"], "sibling"
    ).selectExpr(
        "2 * message as step",
        "coalesce(2 * sibling.message + 1, 2 * parent) as back",
        "1L as position",
        "1L as depth",
        "messages",
    )
    last_children = (
        nodes.filter("parent is not null")
        .groupBy("parent")
        .max("message")
        .toDF("message", "child")
    )
    exit_steps = nodes.join(last_children, "message", "left")
    exit_steps = exit_steps.selectExpr(
        "2 * message + 1",
        "coalesce(2 * child + 1, 2 * message)",
        "0L",
        "-1L",
        "messages",
    )

    steps = checkpoint(entry_steps.union(exit_steps))
    completed = []
    for iteration in count(1):
        steps = checkpoint(_pointer_jump(steps))
        is_complete = 2 * F.col("messages") <= 2**iteration
        completed.append(steps.filter(is_complete).filter("step % 2 = 0"))
        if 2 * max_thread_size <= 2**iteration:
            prefix_sums = reduce(DataFrame.union, completed)
            return prefix_sums.selectExpr(
                "step div 2 as message",
                "position - 1 as position",
                "depth - 1 as depth",
            )
        steps = steps.filter(~is_complete)


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Add to each step the sums of the step it points back to. Pointer targets are unique, so there is no key skew."""
    sum_cols = ("position", "depth")
    requests = steps.selectExpr(
        "coalesce(back, -1 - step) as meeting", "step", "messages", *sum_cols
    )
    combined = requests.unionByName(
        steps.selectExpr("step as meeting", "back", *sum_cols), allowMissingColumns=True
    )
    agg_exprs = (
        F.sum(name).alias(name) if name in sum_cols else F.max(name).alias(name)
        for name in steps.columns
    )
    return (
        combined.groupBy("meeting")
        .agg(*agg_exprs)
        .filter("step is not null")
        .drop("meeting")
    )
