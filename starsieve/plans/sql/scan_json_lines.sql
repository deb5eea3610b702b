SELECT line FROM review_lines
