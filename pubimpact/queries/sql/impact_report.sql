WITH
{landed_papers},
{report}
FROM report
