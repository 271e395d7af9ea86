"""Structured Streaming jobs that incrementally update a store's tables.

By default, late data is never dropped. Each job uses order-independent aggregations such as min,
max and count, so it produces the same tables regardless of delivery order, batching or restarts.

Every `start_` function returns a running query. By default the query processes all available data
and stops. Pass a trigger interval as `every`, such as "1 minute", to keep it running.
"""
