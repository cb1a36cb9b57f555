SELECT export_row_id, account, retweet, hash_tags, user_mentions, tweet FROM corpus_export
