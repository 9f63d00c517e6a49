"""Spark-native analytics for timed video comments.

Timed comments are short texts that viewers pin to a moment of playback. This
package turns crawled title pages and comment payloads into deduplicated tables,
searches the title catalog, reports comment activity by episode, date, hour,
weekday and playback minute, counts words, and trains and applies a sentiment
classifier. Every operator is a function from DataFrames to a DataFrame, so one
job covers every title of a table at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
