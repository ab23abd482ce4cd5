SELECT shard, line_no, value FROM tweet_lines
