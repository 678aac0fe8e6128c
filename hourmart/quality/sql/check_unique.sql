SELECT projectcode, count(*) AS occurrences FROM projects
GROUP BY projectcode HAVING count(projectcode) > 1
