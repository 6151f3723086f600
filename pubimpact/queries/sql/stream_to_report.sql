WITH
{sent_papers},
{report}
FROM report
