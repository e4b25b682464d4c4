SELECT DISTINCT * FROM petition_posts
