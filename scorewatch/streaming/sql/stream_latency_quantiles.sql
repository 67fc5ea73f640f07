-- with: calls, call_buckets, bucket_quantiles
SELECT * FROM bucket_quantiles
