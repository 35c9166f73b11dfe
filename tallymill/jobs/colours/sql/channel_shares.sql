-- Every vote with its channels as fractions; they are null if one is out of range.
SELECT r, g, b, word,
       CASE WHEN least(r, g, b) >= 0 AND greatest(r, g, b) <= 255 THEN [r / 255, g / 255, b / 255] END AS shares
FROM colour_votes
