"""Keep each conversation's recent messages as they arrive and emit one history request
per user message.

State is per conversation: the distinct messages seen so far (turn, role, content, reset,
arrival time), bounded by the conversation's length. A message's window holds the last
``n`` messages of its conversation, by turn, that had arrived when it did, at or before its
turn and not hidden by a reset that had also arrived. Repeated deliveries count once, a late
message is missing from windows emitted before it arrived, and when nothing is late the
result equals the batch ``history_windows``. State does not expire, so a conversation may go on
after any pause; keep it in the RocksDB state store, which does not need it to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablescout.workspace import ship_package

HISTORY_SCHEMA = ("conv_id bigint, turn bigint, "
                  "history array<struct<role:string,content:string>>")
STATE_SCHEMA = ("turns array<bigint>, roles array<string>, contents array<string>, "
                "resets array<boolean>, arrived array<bigint>")
_COLS = ["turn", "role", "content", "reset", "arrived"]


def _windows(known: pd.DataFrame, new_users: pd.DataFrame, n: int) -> list:
    out = []
    turns = known["turn"].to_numpy()
    arrived = known["arrived"].to_numpy()
    resets = known["reset"].to_numpy(dtype=bool)
    for turn, at in zip(new_users["turn"], new_users["arrived"]):
        visible = (turns <= turn) & (arrived <= at)
        reset_turns = turns[visible & resets]
        floor = reset_turns.max() if len(reset_turns) else np.iinfo(np.int64).min
        keep = known[visible & (turns >= floor)].sort_values("turn").tail(n)
        out.append([{"role": r, "content": c} for r, c in zip(keep["role"], keep["content"])])
    return out


def _update(n: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState):
        (conv_id,) = key
        if state.exists:
            turns, roles, contents, resets, arrived = state.get
            known = pd.DataFrame({"turn": list(turns), "role": list(roles),
                                  "content": list(contents), "reset": list(resets),
                                  "arrived": list(arrived)})
        else:
            known = pd.DataFrame({c: [] for c in _COLS})
        batch = pd.concat(list(batches), ignore_index=True)
        batch = batch.assign(arrived=batch["received_at"].astype("int64") // 1000)
        batch = batch.sort_values(["arrived", "turn"]).drop_duplicates("turn")
        fresh = batch[~batch["turn"].isin(set(known["turn"]))][_COLS]
        if len(fresh) == 0:
            return
        known = pd.concat([known.astype(fresh.dtypes.to_dict()), fresh], ignore_index=True)
        users = fresh[fresh["role"] == "user"]
        if len(users):
            yield pd.DataFrame({"conv_id": [conv_id] * len(users),
                                "turn": users["turn"].to_numpy(),
                                "history": _windows(known, users, n)})
        state.update((known["turn"].tolist(), known["role"].tolist(),
                      known["content"].tolist(), known["reset"].astype(bool).tolist(),
                      known["arrived"].astype("int64").tolist()))
    return update


def stream_history(messages: DataFrame, n: int = 10) -> DataFrame:
    """Streaming ``conv_id, turn, history`` from a stream of transcript messages.

    ``messages`` has ``conv_id, turn, role, content, reset, received_at``.
    """
    ship_package(messages.sparkSession)
    return (messages.select("conv_id", "turn", "role", "content", "reset", "received_at")
            .groupBy("conv_id")
            .applyInPandasWithState(_update(n), HISTORY_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))
