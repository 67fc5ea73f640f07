-- with: growth, scraped_buckets, bucket_quantiles
SELECT * FROM bucket_quantiles
