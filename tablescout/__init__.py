"""tablescout: profile a database's data dictionary and answer questions about it with Spark.

The package turns dictionary relations into one searchable document per table, embeds and
publishes those documents as a versioned vector collection, retrieves the nearest tables for
whole tables or streams of questions, and assembles the prompts, responses and transcripts of
a question-answering service, all as composable DataFrame and Structured Streaming operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
