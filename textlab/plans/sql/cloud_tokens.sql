-- include: _petition_chain
SELECT article_id, pos, token FROM cloud
