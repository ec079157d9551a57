"""Jobs: each query function takes (spark, data_folder) and returns a DataFrame.

A data folder holds one Parquet dataset per input table (txn_feed, gift_feed,
ship_feed, txn_feed_prev, order_export, taxonomy). The loads write their layers
under the session's checkpoint folder and return small row-count reports.
"""
