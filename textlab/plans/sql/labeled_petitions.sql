-- include: _petition_chain
SELECT * FROM labeled
