"""Streaming jobs that maintain tables from the result, revision and lap feeds.

A record or its duplicate may arrive years late and must still be counted exactly once. These streams
therefore set no watermark and keep their deduplication state on disk in RocksDB.
"""
