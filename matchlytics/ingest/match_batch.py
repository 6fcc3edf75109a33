"""Select the landed match documents to store and identify their new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from matchlytics.ingest.matches import (
    get_earliest_documents,
    flatten_match_header,
    participant_rows,
)
from matchlytics.ingest.responses import RESPONSE_ORDER, filter_valid_responses
from matchlytics.operators.joins import SizedFrame, anti_join_history
from matchlytics.scratch import Scratch

ROW_KEY = ["matchId", "puuid"]


@dataclass(frozen=True)
class MatchBatch:
    """A batch of matches from staged responses, deduplicated to the earliest valid document per match.

    Selection uses only ids and timestamps. As long as the selection is small enough to broadcast, neither
    the documents nor the stored history are shuffled.
    """

    staged: DataFrame
    chosen: SizedFrame
    scratch: Scratch

    @classmethod
    def unseen(
        cls, staged: DataFrame, headers: DataFrame, scratch: Scratch
    ) -> MatchBatch:
        """Build a batch of the matches with no stored header, checking against headers of any age."""
        earliest = _earliest_deliveries(staged, scratch)
        new_matches_df = anti_join_history(
            earliest, earliest.within_range(headers), ["matchId"]
        )
        return cls(
            staged,
            (
                SizedFrame.saved(new_matches_df, scratch, range_of="matchId")
                if earliest.count
                else earliest
            ),
            scratch,
        )

    @classmethod
    def of_all(cls, staged: DataFrame, scratch: Scratch) -> MatchBatch:
        return cls(staged, _earliest_deliveries(staged, scratch), scratch)

    @property
    def documents(self) -> DataFrame:
        return filter_valid_responses(self.staged).join(
            self.chosen.join_side, "delivery", "left_semi"
        )

    def headers(self) -> DataFrame:
        return flatten_match_header(self.documents)

    def new_participants(self, stored_df: DataFrame) -> DataFrame:
        """Return the ranked participant rows missing from ``stored_df``: all of them, unless a run was interrupted."""
        candidate_keys = self.chosen.within_range(stored_df).select(*ROW_KEY)
        existing_keys = SizedFrame.saved(
            candidate_keys.join(self.chosen.join_side, "matchId", "left_semi"),
            self.scratch,
        )
        participants_df = participant_rows(self.documents)
        return (
            participants_df.join(existing_keys.join_side, ROW_KEY, "left_anti")
            if existing_keys.count
            else participants_df
        )


def drop_stored_matches(
    validated_df: DataFrame, responses: DataFrame, headers: DataFrame
) -> DataFrame:
    """Drop the valid documents of already stored matches before staging. Keep invalid responses for the quarantine.

    Matches are requested by id, so the request keys identify the relevant stored ids without parsing any body.
    This is only an optimization, applied when those keys can be broadcast; :meth:`MatchBatch.unseen` is authoritative.
    """
    requested_ids = SizedFrame.of(responses.select(col("request_key").alias("matchId")))
    if not requested_ids.fits_broadcast:
        return validated_df
    stored_ids = headers.join(requested_ids.join_side, "matchId", "left_semi").select(
        col("matchId").alias("stored")
    )
    valid_id = when(col("reason").isNull(), col("matchId"))
    return validated_df.join(
        broadcast(stored_ids), valid_id == col("stored"), "left_anti"
    )


def _earliest_deliveries(staged: DataFrame, scratch: Scratch) -> SizedFrame:
    earliest_df = get_earliest_documents(
        filter_valid_responses(staged).select("matchId", *RESPONSE_ORDER, "delivery")
    )
    return SizedFrame.saved(earliest_df.drop("fetched_at"), scratch, range_of="matchId")
